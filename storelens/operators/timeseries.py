"""Daily revenue series, rolling statistics and forecasting features.

Every operator takes ``keys`` so the same code builds one global series
(``keys=()``) or one series per category, region or product.  Windows are
partitioned by the keys and ordered by date; they count rows, not days, since
days without sales are absent.  The global series has one row per day of a
bounded date span, so its unpartitioned window is small by construction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = [1, 7, 14, 21, 28, 30]
WINDOWS = [7, 14, 30]
CALENDAR = ["is_weekend", "is_q4", "month_sin", "month_cos", "dow_sin", "dow_cos"]
LOG_FEATURES = (
    [f"lag_{n}" for n in LAGS]
    + [f"roll_mean_{w}" for w in WINDOWS]
    + [f"roll_std_{w}" for w in WINDOWS]
    + CALENDAR
)


def _ordered(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")


def trailing(agg, column: str, rows: int, keys: Sequence[str] = (), include_current: bool = True) -> Column:
    """``agg`` over ``rows`` rows ending at (or just before) the current one; NULL until full."""
    end = 0 if include_current else -1
    start = end - rows + 1
    w = _ordered(keys).rowsBetween(start, end)
    return F.when(F.count(column).over(w) == rows, agg(column).over(w))


def weekday(c: Column | str) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(F.col(c) if isinstance(c, str) else c)


def daily_totals(clean: DataFrame, keys: Sequence[str] = (), sums: Sequence[str] = ()) -> DataFrame:
    """Revenue, exact to the cent, and the sums of whole-number columns per (key,) date with sales."""
    revenue = F.sum(F.round(F.col("revenue") * 100).cast("long")).cast("double") / 100.0
    return clean.groupBy(*keys, "date").agg(revenue.alias("revenue"), *[F.sum(c).cast("long").alias(c) for c in sums])


def without_gaps(daily: DataFrame, until: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``daily`` with a row for every calendar day from a series' first date to ``until``.

    ``until`` is one row with ``last_date``. Days without a row get ``values`` of 0, and
    days_since, the days since the latest row, tells them apart. Each row brings the empty
    days after it along, so series need no separate calendar and no join.
    """
    following = F.coalesce(F.lead("date").over(_ordered(keys)), F.date_add("last_date", 1))
    days = F.explode(F.sequence("date", F.date_sub("_next", 1))).alias("_day")
    spread = daily.crossJoin(F.broadcast(until)).withColumn("_next", following).select(*keys, "date", *values, days)
    return spread.select(
        *keys,
        F.col("_day").alias("date"),
        *[F.when(F.col("_day") == F.col("date"), F.col(v)).otherwise(F.lit(0)).cast(daily.schema[v].dataType).alias(v) for v in values],
        F.datediff("_day", "date").alias("days_since"),
    )


def daily_sales(clean: DataFrame, keys: Sequence[str] = (), sums: Sequence[str] = ()) -> DataFrame:
    """Totals per (key,) date with sales, trailing 7- and 30-row revenue means and calendar columns."""
    keys = list(keys)
    return daily_totals(clean, keys, sums).select(
        *keys,
        "date",
        "revenue",
        *sums,
        trailing(F.avg, "revenue", 7, keys).alias("rolling_7d"),
        trailing(F.avg, "revenue", 30, keys).alias("rolling_30d"),
        F.month("date").alias("month"),
        weekday("date").alias("dayofweek"),
        F.when(weekday("date") >= 5, 1).otherwise(0).alias("is_weekend"),
    )


def rolling_stats(daily: DataFrame, window: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """Trailing mean and sample standard deviation of revenue over ``window`` rows."""
    keys = list(keys)
    return daily.select(
        *keys,
        "date",
        "revenue",
        trailing(F.avg, "revenue", window, keys).alias("rolling_mean"),
        trailing(F.stddev_samp, "revenue", window, keys).alias("rolling_std"),
    )


def calendar_columns(date: Column | str) -> list[Column]:
    d = F.col(date) if isinstance(date, str) else date
    month = F.month(d)
    wd = weekday(d)
    two_pi = 2.0 * math.pi
    return [
        F.when(wd >= 5, 1).otherwise(0).alias("is_weekend"),
        F.when(month >= 10, 1).otherwise(0).alias("is_q4"),
        F.sin(F.lit(two_pi) * month / 12.0).alias("month_sin"),
        F.cos(F.lit(two_pi) * month / 12.0).alias("month_cos"),
        F.sin(F.lit(two_pi) * wd / 7.0).alias("dow_sin"),
        F.cos(F.lit(two_pi) * wd / 7.0).alias("dow_cos"),
    ]


def calendar_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Weekend and Q4 flags and cyclical month and weekday encodings per date."""
    return daily.select(*keys, "date", *calendar_columns("date"))


def forecast_features(
    daily: DataFrame,
    keys: Sequence[str] = (),
    lags: Sequence[int] = tuple(LAGS),
    windows: Sequence[int] = tuple(WINDOWS),
    log: bool = True,
    with_std: bool = True,
) -> DataFrame:
    """Lags, prior-window means and sample stds of y and calendar features; rows with a NULL drop.

    y = ln(1 + revenue) when ``log`` (else revenue itself).  Windows end on the row
    before the current one.
    """
    keys = list(keys)
    w = _ordered(keys)
    y = F.log1p("revenue") if log else F.col("revenue")
    base = daily.select(*keys, "date", "revenue", y.alias("y"))
    cols = [F.lag("y", n).over(w).alias(f"lag_{n}") for n in lags]
    cols += [trailing(F.avg, "y", n, keys, include_current=False).alias(f"roll_mean_{n}") for n in windows]
    if with_std:
        cols += [trailing(F.stddev_samp, "y", n, keys, include_current=False).alias(f"roll_std_{n}") for n in windows]
    feats = base.select(*keys, "date", "revenue", "y", *cols, *calendar_columns("date"))
    names = [c for c in feats.columns if c not in (*keys, "date", "revenue", "y")]
    return feats.dropna(subset=names)


def time_split(features: DataFrame, holdout_days: int = 60, keys: Sequence[str] = ()) -> DataFrame:
    """split = 'train' for date <= latest date - holdout_days (per key), else 'test'."""
    keys = list(keys)
    last = features.groupBy(*keys).agg(F.max("date").alias("_last"))
    # One row per series: broadcast only the single global row; keyed tables are sized at run time.
    joined = features.join(last, on=keys, how="inner") if keys else features.crossJoin(F.broadcast(last))
    return joined.withColumn(
        "split",
        F.when(F.col("date") <= F.date_sub("_last", holdout_days), F.lit("train")).otherwise(F.lit("test")),
    ).drop("_last")
