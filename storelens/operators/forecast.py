"""Revenue forecasting: ridge back-tests, recursive multi-day forecasts, tree
back-tests, accuracy metrics, dashboard timelines and what-if scenarios.

Scaling runs along the series keys (``keys=()`` is the single global series,
``keys=["category"]`` one model per category):

* ridge: training means and population deviations, then the Gram matrix of the
  standardised features and their products with y, are plain grouped
  aggregates; each series' small system is solved in ``applyInPandas`` and
  predictions are SQL dot products;
* recursion: the last 30 values of each series meet its coefficients, and whole
  batches of series are stepped day by day as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import round_half_even
from storelens.operators import timeseries
from storelens.operators.quantiles import join_null_safe
from storelens.session import cut_lineage

HOLDOUT_DAYS = 60
HORIZON = 30
LOG_ALPHA = 0.01
RAW_ALPHA = 1.0
MAPE_TARGET = 12.0

# Raw-revenue baseline: calendar, lags and prior-window means.
RAW_LAGS = [1, 7, 14, 21, 30]
RAW_WINDOWS = [7, 14, 30]
RAW_FEATURES = (
    ["month", "weekday", "is_weekend", "is_q4"] + [f"lag_{n}" for n in RAW_LAGS] + [f"roll_mean_{w}" for w in RAW_WINDOWS]
)
# Tree models add lag 28 and the prior-window standard deviations.
TREE_FEATURES = RAW_FEATURES + ["lag_28", "roll_std_7", "roll_std_14", "roll_std_30"]


def raw_features(daily: DataFrame, keys: Sequence[str] = (), with_std: bool = False) -> DataFrame:
    """Raw-revenue features: month, weekday, weekend, Q4, lags and prior-window means (and stds)."""
    lags = RAW_LAGS + ([28] if with_std else [])
    feats = timeseries.forecast_features(daily, keys, lags=lags, windows=RAW_WINDOWS, log=False, with_std=with_std)
    return feats.withColumn("month", F.month("date")).withColumn("weekday", timeseries.weekday("date"))


# ----------------------------------------------------------------------------- ridge


def _standardized(features: DataFrame, names: Sequence[str], keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Standardise with training means and population stds (zero std gives 0)."""
    train = features.where(F.col("split") == "train")
    stats = train.groupBy(*keys).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in names],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in names],
        F.avg("y").alias("_ybar"),
    )
    joined = join_null_safe(features, stats, keys) if keys else features.crossJoin(F.broadcast(stats))
    z = joined.select(
        "*",
        *[
            F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0)).alias(f"_z_{c}")
            for c in names
        ],
    )
    return z, stats


def fit_ridge(features: DataFrame, names: Sequence[str], alpha: float, keys: Sequence[str] = ()) -> DataFrame:
    """Ridge per series on training rows: minimise ||y - b - Zw||^2 + alpha ||w||^2.

    Z is standardised on the training rows, so the intercept is the training mean of y
    and w solves (Z'Z + alpha I) w = Z'(y - ybar).  Returns one row per series with the
    standardisation, intercept and coefficients.
    """
    keys = list(keys)
    names = list(names)
    z, stats = _standardized(features, names, keys)
    train = z.where(F.col("split") == "train")
    p = len(names)
    yc = F.col("y") - F.col("_ybar")
    gram = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[
            F.sum(F.col(f"_z_{names[i]}") * F.col(f"_z_{names[j]}")).alias(f"_g_{i}_{j}")
            for i in range(p)
            for j in range(i, p)
        ],
        *[F.sum(F.col(f"_z_{names[i]}") * yc).alias(f"_c_{i}") for i in range(p)],
    )
    key_fields = [f for f in gram.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [T.StructField("coef", T.ArrayType(T.DoubleType()))])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        g = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                g[i, j] = g[j, i] = row[f"_g_{i}_{j}"]
        c = np.array([row[f"_c_{i}"] for i in range(p)], dtype=float)
        w = np.linalg.solve(g + alpha * np.eye(p), c)
        out = {k: [row[k]] for k in keys}
        out["coef"] = [w.tolist()]
        return pd.DataFrame(out)

    if keys:
        coefs = gram.groupBy(*keys).applyInPandas(solve, out_schema)
    else:
        coefs = gram.withColumn("_one", F.lit(1)).groupBy("_one").applyInPandas(
            lambda pdf: solve(pdf), out_schema
        )
    model = join_null_safe(stats, coefs, keys) if keys else stats.crossJoin(coefs)
    return model


def ridge_predict(features: DataFrame, model: DataFrame, names: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``b + w.z`` for every row, with the model's training standardisation."""
    keys = list(keys)
    names = list(names)
    m = model.select(*keys, "_ybar", "coef", *[f"_m_{c}" for c in names], *[f"_s_{c}" for c in names])
    joined = join_null_safe(features, m, keys) if keys else features.crossJoin(F.broadcast(m))
    terms = [
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
        * F.element_at("coef", i + 1)
        for i, c in enumerate(names)
    ]
    pred = F.col("_ybar") + sum(terms, F.lit(0.0))
    return joined.withColumn("_pred", pred).drop("_ybar", "coef", *[f"_m_{c}" for c in names], *[f"_s_{c}" for c in names])


def ridge_backtest(
    daily: DataFrame,
    keys: Sequence[str] = (),
    alpha: float = LOG_ALPHA,
    holdout_days: int = HOLDOUT_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Log-ridge back-test: ``(predictions, model)``; predictions hold date, actual, predicted."""
    keys = list(keys)
    feats = timeseries.time_split(timeseries.forecast_features(daily, keys), holdout_days, keys)
    model = fit_ridge(feats, timeseries.LOG_FEATURES, alpha, keys)
    pred = ridge_predict(feats.where(F.col("split") == "test"), model, timeseries.LOG_FEATURES, keys)
    return pred.select(*keys, "date", F.col("revenue").alias("actual"), F.expm1("_pred").alias("predicted")), model


def raw_ridge_backtest(
    daily: DataFrame, keys: Sequence[str] = (), alpha: float = RAW_ALPHA, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Raw-revenue ridge baseline with 12 features; predictions clipped at 0."""
    keys = list(keys)
    feats = timeseries.time_split(raw_features(daily, keys).withColumn("y", F.col("revenue")), holdout_days, keys)
    model = fit_ridge(feats, RAW_FEATURES, alpha, keys)
    pred = ridge_predict(feats.where(F.col("split") == "test"), model, RAW_FEATURES, keys)
    return pred.select(*keys, "date", F.col("revenue").alias("actual"), F.greatest(F.col("_pred"), F.lit(0.0)).alias("predicted"))


def tree_backtest(
    daily: DataFrame,
    kind: str = "gbt",
    holdout_days: int = HOLDOUT_DAYS,
    trees: int | None = None,
    depth: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Boosted trees (200 x depth 4, rate 0.05) or a random forest (150 x depth 8) on raw revenue."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

    feats = timeseries.time_split(raw_features(daily, with_std=True).withColumn("y", F.col("revenue")), holdout_days)
    assembler = VectorAssembler(inputCols=TREE_FEATURES, outputCol="features")
    if kind == "gbt":
        est = GBTRegressor(
            labelCol="y", maxIter=trees or 200, maxDepth=depth or 4, stepSize=0.05, seed=seed, checkpointInterval=10
        )
    else:
        est = RandomForestRegressor(
            labelCol="y", numTrees=trees or 150, maxDepth=depth or 8, featureSubsetStrategy="all", seed=seed
        )
    train = feats.where(F.col("split") == "train").persist()
    try:
        model = Pipeline(stages=[assembler, est]).fit(train)
    finally:
        train.unpersist()
    test = feats.where(F.col("split") == "test")
    return model.transform(test).select(
        "date", F.col("revenue").alias("actual"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted")
    )


# ----------------------------------------------------------------------------- metrics


def forecast_metrics(pred: DataFrame, keys: Sequence[str] = (), target: float = MAPE_TARGET) -> DataFrame:
    """MAPE %, RMSE, MAE (2 dp, half-even), pass flag and hold-out size (per key)."""
    err = F.col("actual") - F.col("predicted")
    mape = F.avg(F.abs(err) / F.greatest(F.abs(F.col("actual")), F.lit(2.22e-16))) * 100
    out = pred.groupBy(*keys).agg(
        mape.alias("_mape"),
        F.sqrt(F.avg(err * err)).alias("_rmse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select(
        *keys,
        round_half_even("_mape", 2).alias("mape"),
        round_half_even("_rmse", 2).alias("rmse"),
        round_half_even("_mae", 2).alias("mae"),
        (round_half_even("_mape", 2) <= target).alias("passed"),
        "rows",
    )


# ----------------------------------------------------------------------------- recursion


#: Days of history that the longest lag and window look back.
MEMORY = max(*timeseries.LAGS, *timeseries.WINDOWS)


def _calendar(days: pd.DatetimeIndex) -> dict[str, np.ndarray]:
    """Calendar features of one date per series."""
    turn = {"month": 2 * np.pi * days.month.to_numpy() / 12, "dow": 2 * np.pi * days.dayofweek.to_numpy() / 7}
    waves = {f"{k}_{f.__name__}": f(v) for k, v in turn.items() for f in (np.sin, np.cos)}
    return {"is_weekend": days.dayofweek.to_numpy() >= 5, "is_q4": days.quarter.to_numpy() == 4, **waves}


def step_features(memory: np.ndarray, days: pd.DatetimeIndex, ddof: int = 0) -> np.ndarray:
    """The model's features for the next day of many series at once.

    ``memory`` has a row per series: its latest log revenues, newest last, with NaN
    in front of short histories.  A lag beyond the history is the mean of the last
    seven values; a window beyond it covers what there is.
    """
    known = ~np.isnan(memory)
    values = np.where(known, memory, 0.0)
    columns: dict[str, np.ndarray] = _calendar(days)
    recent = values[:, -7:].sum(axis=1) / known[:, -7:].sum(axis=1)
    for lag in timeseries.LAGS:
        columns[f"lag_{lag}"] = np.where(known[:, -lag], values[:, -lag], recent)
    for width in timeseries.WINDOWS:
        count = known[:, -width:].sum(axis=1)
        mean = values[:, -width:].sum(axis=1) / count
        spread = (np.where(known, memory - mean[:, None], 0.0)[:, -width:] ** 2).sum(axis=1)
        columns[f"roll_mean_{width}"] = mean
        columns[f"roll_std_{width}"] = np.sqrt(spread / np.where(count > ddof, count - ddof, np.nan))
    return np.stack([columns[name] for name in timeseries.LOG_FEATURES], axis=1).astype(float)


def recursive_forecast(
    daily: DataFrame,
    model: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON,
    ddof: int = 0,
) -> DataFrame:
    """Forecast ``horizon`` days past each series' last date, feeding predictions back.

    Only the last 30 log revenues of a series matter, so these are all that leaves
    the daily table.  Series are stepped together, a batch at a time: the
    training-only ridge model predicts the next day, and the unclipped prediction
    joins the history.  Windows use the population std (``ddof=0``) unless told otherwise.
    """
    keys = list(keys)
    names = list(timeseries.LOG_FEATURES)
    newest = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    latest = daily.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= MEMORY)
    packed = latest.groupBy(*keys).agg(
        F.max("date").alias("_last"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("date", F.log1p("revenue").alias("y")))), lambda s: s["y"]
        ).alias("_memory"),
    )
    fitted = model.select(
        *keys,
        "_ybar",
        "coef",
        F.array(*[f"_m_{c}" for c in names]).alias("_mean"),
        F.array(*[f"_s_{c}" for c in names]).alias("_std"),
    )
    joined = join_null_safe(packed, fitted, keys) if keys else packed.crossJoin(F.broadcast(fitted))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            memory = np.full((len(batch), MEMORY), np.nan)
            for row, values in zip(memory, batch["_memory"], strict=True):
                row[MEMORY - len(values) :] = values
            mean, std, coef = (np.stack(batch[c].to_numpy()).astype(float) for c in ("_mean", "_std", "coef"))
            weight = np.where(std > 0, coef / np.where(std > 0, std, 1.0), 0.0)  # constant features say nothing
            last = pd.DatetimeIndex(pd.to_datetime(batch["_last"]))
            for day in range(1, horizon + 1):
                dates = last + pd.Timedelta(days=day)
                z = np.where(std > 0, step_features(memory, dates, ddof) - mean, 0.0)
                ahead = batch["_ybar"].to_numpy() + (z * weight).sum(axis=1)
                memory = np.column_stack([memory[:, 1:], ahead])
                yield batch[keys].assign(date=dates.date, forecast_revenue=np.maximum(np.expm1(ahead), 0.0))

    key_fields = [f for f in joined.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, T.StructField("date", T.DateType()), T.StructField("forecast_revenue", T.DoubleType())])
    return joined.mapInPandas(run, schema)


def long_series(daily: DataFrame, keys: Sequence[str], min_rows: int = 31) -> DataFrame:
    """The rows of series with at least ``min_rows`` dates: enough for the longest lag."""
    sizes = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return join_null_safe(daily, sizes.where(F.col("_rows") >= min_rows).drop("_rows"), list(keys), how="left_semi")


def forecast_series(
    daily: DataFrame, keys: Sequence[str] = (), min_rows: int = 31, horizon: int = HORIZON
) -> DataFrame:
    """Back-test and recursive forecast of every series: ``keys, date, forecast_revenue, mape``.

    Series with fewer than ``min_rows`` dated rows or an empty training part are skipped.
    """
    keys = list(keys)
    eligible = long_series(daily, keys, min_rows) if keys else daily
    pred, model = ridge_backtest(eligible, keys)
    metrics = forecast_metrics(pred, keys).select(*keys, "mape")
    fc = recursive_forecast(eligible, model, keys, horizon)
    return join_null_safe(fc, metrics, keys, how="left") if keys else fc.crossJoin(F.broadcast(metrics))


def origin_backtest(daily: DataFrame, horizon: int = HORIZON, min_rows: int = 365, target: float = MAPE_TARGET) -> DataFrame:
    """How the recursive forecast would have done from every past month end.

    Each month end with a year of dates behind it and ``horizon`` days of sales ahead is an
    origin.  The series up to an origin is a series of its own, so all origins are fitted
    and forecast together.  Forecast days without sales are left out; an origin without
    any day to compare has no row.
    """
    # One row per day of the business, so the whole series fits a broadcast and a window.
    span = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))
    ends = span.select("hi", F.explode(months).alias("m")).select("hi", F.last_day("m").alias("origin"))
    origins = ends.where(F.date_add("origin", horizon) <= F.col("hi")).select("origin")
    known = daily.select("date", "revenue")
    cut = cut_lineage(
        long_series(known.join(F.broadcast(origins), F.col("date") <= F.col("origin")), ["origin"], min_rows)
    )
    _, model = ridge_backtest(cut, ["origin"])
    ahead = recursive_forecast(cut, model, ["origin"], horizon)
    # A forecast starts after the last day with sales, which may lie before the month end.
    pairs = cut_lineage(
        ahead.join(known, on="date", how="inner").select(
            "origin", F.col("revenue").alias("actual"), F.col("forecast_revenue").alias("predicted")
        )
    )
    totals = pairs.groupBy("origin").agg(F.sum("predicted").alias("forecast_total"), F.sum("actual").alias("actual_total"))
    return (
        forecast_metrics(pairs, ["origin"], target)
        .join(totals, on="origin", how="inner")
        .select("origin", "rows", "forecast_total", "actual_total", "mape", "rmse", "mae", "passed")
    )


# ----------------------------------------------------------------------------- reports


def forecast_report(forecast: DataFrame, daily: DataFrame, band: float = 0.1, days: int = 90) -> DataFrame:
    """Recent actuals (date >= last date - days) then forecast days with a +/- band."""
    last = daily.agg(F.max("date").alias("_last"))
    actual = (
        daily.crossJoin(F.broadcast(last))
        .where(F.col("date") >= F.date_sub("_last", days))
        .select(
            "date",
            F.lit("actual").alias("kind"),
            "revenue",
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
        )
    )
    fc = forecast.select(
        "date",
        F.lit("forecast").alias("kind"),
        F.col("forecast_revenue").alias("revenue"),
        (F.col("forecast_revenue") * (1 - band)).alias("lower"),
        (F.col("forecast_revenue") * (1 + band)).alias("upper"),
    )
    return actual.unionByName(fc)


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Total, mean and peak of a forecast, with its first and last date."""
    return forecast.agg(
        F.sum("forecast_revenue").alias("total"),
        F.avg("forecast_revenue").alias("mean"),
        F.max("forecast_revenue").alias("peak"),
        F.min("date").alias("start"),
        F.max("date").alias("end"),
    )


# Season multipliers of what-if plans.
SEASON_FACTORS = {"Normal": 1.0, "Festive/Q4": 1.3, "Off-Season": 0.8, "Sale Event": 1.5}


def season_factor(c: str = "season"):
    expr = None
    for name, v in SEASON_FACTORS.items():
        expr = F.when(F.col(c) == name, F.lit(v)) if expr is None else expr.when(F.col(c) == name, F.lit(v))
    return expr


def forecast_what_if(forecast: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario: demand x campaign x season factor applied to the forecast total."""
    total = forecast.agg(F.sum("forecast_revenue").alias("original_total"))
    plans = scenarios.select(
        "scenario_id",
        (
            (F.lit(1.0) + F.col("demand_change_pct") / 100.0)
            * (F.lit(1.0) + F.col("campaign_impact_pct") / 100.0)
            * season_factor()
        ).alias("factor"),
    )
    return (
        plans.crossJoin(F.broadcast(total))
        .withColumn("adjusted_total", F.col("original_total") * F.col("factor"))
        .withColumn("difference", F.col("adjusted_total") - F.col("original_total"))
        .withColumn(
            "pct_change",
            F.when(F.col("original_total") == 0, F.lit(None)).otherwise(F.col("difference") / F.col("original_total") * 100),
        )
        .select("scenario_id", "factor", "original_total", "adjusted_total", "difference", "pct_change")
    )
