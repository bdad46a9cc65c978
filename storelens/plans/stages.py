"""End-to-end stages: segmentation, forecasting, churn scoring and the whole batch.

Each stage reads the raw tables, writes its outputs under a fresh folder in the
shared checkpoint area (never overwriting an earlier run) and returns its main
table read back from what it wrote.  Inputs reused by several steps are cut
from their lineage once (reliable checkpoints), so a lost executor recomputes
from the last written table, not from the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import churn, cleaning, drift, features, forecast, inventory, quality, segmentation, timeseries
from storelens.plans.jobs import build_customer_features, stored_clean_rows
from storelens.plans.scorecard import scorecard
from storelens.session import cut_lineage, fresh_work_path
from storelens.sources import read_table, write_table


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_rows(read_table(spark, data_dir, "purchases"))
    return features.customer_features(
        clean,
        cleaning.current_shoppers(read_table(spark, data_dir, "shoppers")),
        read_table(spark, data_dir, "products"),
    )


# ----------------------------------------------------------------------------- segmentation


def run_segmentation(feats: DataFrame, out_dir: str, restarts: int = 10) -> dict[str, str]:
    """Standardise, choose k by silhouette, fit, profile and name segments; write outputs."""
    points = cut_lineage(segmentation.standardize(feats))
    labels, sweep = segmentation.segment(points, restarts=restarts)
    labelled = feats.join(labels, on="customer_id", how="inner")
    names = segmentation.segment_names(labelled)
    segments = labelled.join(F.broadcast(names.select("cluster", "segment")), on="cluster", how="inner")
    paths = {
        "customer_segments": f"{out_dir}/customer_segments",
        "cluster_summary": f"{out_dir}/cluster_summary",
        "k_sweep": f"{out_dir}/k_sweep",
        "segment_report": f"{out_dir}/segment_report",
    }
    write_table(segments, paths["customer_segments"])
    written = feats.sparkSession.read.parquet(paths["customer_segments"])
    write_table(segmentation.cluster_summary(written), paths["cluster_summary"])
    write_table(sweep, paths["k_sweep"])
    write_table(segmentation.segment_report(written, names), paths["segment_report"])
    return paths


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments: features plus the chosen k-means cluster and its segment name."""
    out = fresh_work_path(spark, "segments")
    paths = run_segmentation(cut_lineage(_customer_features(spark, data_dir)), out)
    return _read_back(spark, paths["customer_segments"])


# ----------------------------------------------------------------------------- forecasting


def run_forecast(daily: DataFrame, out_dir: str) -> dict[str, str]:
    """Log-ridge back-test, metrics and 30-day recursive forecast; writes forecast and metrics."""
    pred, model = forecast.ridge_backtest(daily)
    model = cut_lineage(model)
    metrics = forecast.forecast_metrics(pred)
    fc = forecast.recursive_forecast(daily, model)
    paths = {
        "forecast": f"{out_dir}/forecast",
        "model_metrics": f"{out_dir}/model_metrics",
        "backtest": f"{out_dir}/backtest",
    }
    write_table(fc, paths["forecast"])
    write_table(metrics, paths["model_metrics"])
    write_table(pred, paths["backtest"])
    return paths


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day revenue forecast from the log-ridge model, with its hold-out MAPE on every row."""
    daily = cut_lineage(timeseries.daily_sales(cleaning.clean_rows(read_table(spark, data_dir, "purchases"))))
    paths = run_forecast(daily, fresh_work_path(spark, "forecast"))
    fc = _read_back(spark, paths["forecast"])
    metrics = _read_back(spark, paths["model_metrics"]).select("mape", "rmse", "mae", "passed")
    return fc.crossJoin(F.broadcast(metrics))


# ----------------------------------------------------------------------------- churn


def run_churn(clean: DataFrame, feats: DataFrame, out_dir: str, trees: int = 200) -> dict[str, str]:
    """Labels, stratified split, weighted GBT, hold-out metrics, scores and risk bands for all."""
    labels = cut_lineage(churn.churn_labels(clean))
    split = churn.stratified_split(labels)
    training = cut_lineage(churn.churn_training_table(feats, split, churn.MODEL_FEATURES))
    model = churn.fit_churn_model(training, trees=trees)
    scores = churn.score(model, feats)
    bands = churn.risk_bands(scores)
    test = (
        churn.score(model, training.where(F.col("split") == "test"))
        .join(training.select("customer_id", "churned"), on="customer_id")
        .withColumnRenamed("churn_probability", "score")
    )
    paths = {"churn_scores": f"{out_dir}/churn_scores", "churn_metrics": f"{out_dir}/churn_metrics"}
    write_table(bands, paths["churn_scores"])
    written = clean.sparkSession.read.parquet(paths["churn_scores"])
    report = churn.churn_report(written, churn.roc_auc(test), churn.precision_at(test), labels)
    write_table(report, paths["churn_metrics"])
    return paths


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and risk band for every customer from the weighted boosted trees."""
    clean = stored_clean_rows(spark, data_dir)
    feats = build_customer_features(spark, data_dir, clean)
    paths = run_churn(clean, feats, fresh_work_path(spark, "churn"))
    return _read_back(spark, paths["churn_scores"])


# ----------------------------------------------------------------------------- whole batch


def run_all(spark: SparkSession, data_dir: str, out_dir: str, restarts: int = 10, trees: int = 200) -> DataFrame:
    """Validate, clean, build features, segment, forecast, score churn, plan inventory,
    measure drift and build the scorecard; every stage output is written under ``out_dir``.

    Returns one row per written table: stage, table, path, rows.
    """
    purchases = read_table(spark, data_dir, "purchases")
    shoppers = read_table(spark, data_dir, "shoppers")
    products = read_table(spark, data_dir, "products")
    stock = read_table(spark, data_dir, "stock_levels")
    written: list[tuple[str, str, str]] = []

    def put(stage: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        write_table(df, path)
        written.append((stage, name, path))
        return spark.read.parquet(path)

    validation = put("validate", "validation_results", quality.validate(purchases, shoppers, products, stock))
    put("validate", "validation_summary", quality.validation_summary(validation))
    clean = cleaning.clean_rows(purchases)
    sales_clean = put("clean", "sales_clean", cleaning.cap_column(clean, "unit_price").select(*purchases.columns))
    put("clean", "cleaning_report", cleaning.cleaning_report(purchases))
    feats = put(
        "features",
        "customer_features",
        features.customer_features(sales_clean, cleaning.current_shoppers(shoppers), products),
    )
    daily = put("features", "daily_sales", timeseries.daily_sales(sales_clean))
    seg = run_segmentation(feats, f"{out_dir}/segmentation", restarts)
    written += [("segment", k, v) for k, v in seg.items()]
    fc = run_forecast(daily, f"{out_dir}/forecasting")
    written += [("forecast", k, v) for k, v in fc.items()]
    ch = run_churn(sales_clean, feats, f"{out_dir}/churn", trees)
    written += [("churn", k, v) for k, v in ch.items()]
    recs = put(
        "inventory",
        "inventory_recommendations",
        inventory.inventory_recommendations(sales_clean, products, cleaning.current_stock(stock)),
    )
    put("inventory", "inventory_health", inventory.inventory_health(recs, products))
    drift_results = put("drift", "drift_summary", drift.temporal_drift(sales_clean))
    put("drift", "sample_drift", drift.sample_drift(feats))
    metrics = spark.read.parquet(fc["model_metrics"])
    churn_metrics = spark.read.parquet(ch["churn_metrics"])
    auc = churn_metrics.where(F.col("metric") == "AUC_ROC").select(F.col("value").alias("auc"))
    put("scorecard", "scorecard", scorecard(metrics, auc, validation, drift_results))
    counts = [(stage, name, path, spark.read.parquet(path).count()) for stage, name, path in written]
    return spark.createDataFrame(counts, "stage string, table string, path string, rows long")


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch in order, every stage output written; one row per written table."""
    return run_all(spark, data_dir, fresh_work_path(spark, "run"))
