"""Jobs over a folder of raw tables: one function per report, each ``(spark, data_dir)``.

Each job reads the raw tables it needs with their declared schemas and returns
a DataFrame. Jobs that produce a table for others write it and return what was
written.  The folder holds ``purchases``,
``shoppers``, ``products``, ``stock_levels`` and ``scenarios``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import canonical_category
from storelens.operators import (
    churn,
    cleaning,
    cohorts,
    dbscan,
    drift,
    explore,
    features,
    forecast,
    inventory,
    quality,
    replay,
    restatements,
    segmentation,
    timeseries,
)
from storelens.session import checkpoint_root, cut_lineage, fresh_work_path
from storelens.sources import read_table, write_table


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current purchases that pass the row rule (no price cap): the base of most reports."""
    return cleaning.clean_rows(read_table(spark, data_dir, "purchases"))


_clean = clean_rows


def _cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    # The price cap is known only after all clean rows were read.
    return cleaning.cap_column(_written(_clean(spark, data_dir), "uncapped_sales"), "unit_price")


def _features(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    return features.customer_features(
        _clean(spark, data_dir) if clean is None else clean,
        cleaning.current_shoppers(read_table(spark, data_dir, "shoppers")),
        read_table(spark, data_dir, "products"),
    )


log = logging.getLogger(__name__)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write an output table to a new folder in the shared work area and read it back."""
    path = fresh_work_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def stored_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reports need of the clean rows, written once for jobs that read them several times.

    Finding the current version of every sale shuffles and sorts all of them.
    """
    columns = ["customer_id", "product_id", "date", "quantity", "revenue", "discount", "channel"]
    return _written(_clean(spark, data_dir).select(*columns), "clean_rows")


def features_and_labels(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The written customer features and the churn labels, both from the same clean rows."""
    clean = stored_clean_rows(spark, data_dir) if clean is None else clean
    return build_customer_features(spark, data_dir, clean), churn.churn_labels(clean)


# ----------------------------------------------------------------------------- cleaning


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned sales table: current, valid rows, one per transaction, unit price capped.

    The rows delivered, kept and removed are logged.
    """
    purchases = read_table(spark, data_dir, "purchases")
    written = _written(_cleaned_sales(spark, data_dir).select(*purchases.columns), "sales_clean")
    delivered, kept = purchases.count(), written.count()
    log.info("clean_sales: %d rows delivered, %d kept, %d removed", delivered, kept, delivered - kept)
    return written


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered, current, clean and removed by cleaning."""
    return cleaning.cleaning_report(read_table(spark, data_dir, "purchases"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as reported at its own and at every later month end."""
    return restatements.revenue_restatements(read_table(spark, data_dir, "purchases"))


# ----------------------------------------------------------------------------- features


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM values and quintile scores of every buying customer."""
    return features.rfm_scores(_clean(spark, data_dir))


def customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value, order count, online share, discount use and lifetime per customer."""
    return features.customer_behaviour(_clean(spark, data_dir))


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product categories bought per customer."""
    return features.category_diversity(_clean(spark, data_dir), read_table(spark, data_dir, "products"))


def build_customer_features(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """One feature row per purchasing customer with a current shopper record (``clean``: clean rows, if at hand)."""
    return _written(_features(spark, data_dir, clean), "customer_features")


# ----------------------------------------------------------------------------- quality


def _raw(spark: SparkSession, data_dir: str):
    return tuple(read_table(spark, data_dir, t) for t in ("purchases", "shoppers", "products", "stock_levels"))


def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen data-quality checks on the raw tables, one row per check."""
    return _written(quality.validate(*_raw(spark, data_dir)), "validation_results")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks run, passed, failed, warned and whether the data is ready for modelling."""
    return quality.validation_summary(quality.validate(*_raw(spark, data_dir)))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing cells, date span and distinct categories per raw table."""
    return quality.dataset_profile(*_raw(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once: re-sent copies versus corrections."""
    return quality.duplicate_transactions(read_table(spark, data_dir, "purchases"))


def orphan_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales referencing unknown customers or products, with their revenue."""
    return quality.orphan_sales(
        _clean(spark, data_dir), read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "products")
    )


# ----------------------------------------------------------------------------- exploration


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month with empty months as zero."""
    return explore.monthly_revenue(_clean(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and share per product category, largest first."""
    return explore.revenue_by_category(_clean(spark, data_dir), read_table(spark, data_dir, "products"))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and share per sales channel, largest first."""
    return explore.revenue_by_channel(_clean(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """25-bin equal-width histogram of current customers' ages."""
    shoppers = cleaning.current_shoppers(read_table(spark, data_dir, "shoppers"))
    return explore.histogram(shoppers, "age", 25)


def daily_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin equal-width histogram of daily revenue totals."""
    return explore.histogram(timeseries.daily_sales(_clean(spark, data_dir)), "revenue", 40)


def loyalty_tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per loyalty tier and their percentage."""
    return explore.loyalty_tier_shares(cleaning.current_shoppers(read_table(spark, data_dir, "shoppers")))


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean revenue per discount band."""
    return explore.discount_bands(_clean(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of quantity, unit price, discount and revenue (cleaned sales)."""
    return explore.correlation_matrix(_cleaned_sales(spark, data_dir))


def quarterly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online and In-Store revenue per calendar quarter."""
    return explore.quarterly_channel_revenue(_clean(spark, data_dir))


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sales statistics over current rows."""
    purchases = read_table(spark, data_dir, "purchases")
    return explore.sales_summary(cleaning.current_purchases(purchases), read_table(spark, data_dir, "products"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers still buy, and how much, in every later month."""
    return cohorts.cohort_retention(_clean(spark, data_dir))


def revenue_by_tier_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by the loyalty tier that customers held when they bought."""
    return cohorts.revenue_by_tier_at_sale(_clean(spark, data_dir), read_table(spark, data_dir, "shoppers"))


# ----------------------------------------------------------------------------- daily series


def _daily(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    # The price cap changes unit_price only, so the revenue series is built from clean rows.
    return timeseries.daily_sales(_clean(spark, data_dir) if clean is None else clean)


def build_daily_sales(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Daily revenue with 7- and 30-row trailing means and calendar columns (``clean``: clean rows, if at hand)."""
    return _written(_daily(spark, data_dir, clean), "daily_sales")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row rolling mean and sample standard deviation of daily revenue."""
    return timeseries.rolling_stats(_daily(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend, Q4 and cyclical calendar encodings per day of the series."""
    return timeseries.calendar_features(_daily(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 log-revenue forecasting features per date."""
    return timeseries.forecast_features(_daily(spark, data_dir)).select(
        "date", "y", *timeseries.LOG_FEATURES
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and the 60-day hold-out of the forecasting features."""
    return timeseries.time_split(timeseries.forecast_features(_daily(spark, data_dir))).select("date", "split")


# ----------------------------------------------------------------------------- inventory


def _recommendations(spark: SparkSession, data_dir: str, keep_lead_time: bool = False) -> DataFrame:
    return inventory.inventory_recommendations(
        _clean(spark, data_dir),
        read_table(spark, data_dir, "products"),
        cleaning.current_stock(read_table(spark, data_dir, "stock_levels")),
        keep_lead_time=keep_lead_time,
    )


def inventory_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product demand, EOQ, safety stock, reorder point, days of stock, status and order."""
    return _written(_recommendations(spark, data_dir), "inventory_recommendations")


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per stock status and the value of recommended orders."""
    return inventory.inventory_health(_recommendations(spark, data_dir), read_table(spark, data_dir, "products"))


def inventory_view(spark: SparkSession, data_dir: str, category: str = "Home & Kitchen") -> DataFrame:
    """The inventory plan of the category a planner picks ('All' for every product)."""
    return inventory.inventory_view(_recommendations(spark, data_dir), category)


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The past year replayed under each product's recommended reorder point and order size."""
    return replay.reorder_policy_backtest(
        cut_lineage(_clean(spark, data_dir).select("product_id", "date", "quantity")),
        read_table(spark, data_dir, "products"),
        cleaning.current_stock(read_table(spark, data_dir, "stock_levels")),
    )


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to order now, fewest days of stock first."""
    return inventory.reorder_list(_recommendations(spark, data_dir))


def days_of_stock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days of stock per category against a 30-day minimum."""
    return inventory.days_of_stock_by_category(_recommendations(spark, data_dir))


def reorder_value_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, products to reorder and order value per warehouse."""
    return inventory.reorder_value_by_warehouse(
        _recommendations(spark, data_dir),
        cleaning.current_stock(read_table(spark, data_dir, "stock_levels")),
        read_table(spark, data_dir, "products"),
    )


def inventory_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock and reorder points of every product under every what-if plan."""
    return inventory.inventory_what_if(
        _recommendations(spark, data_dir, keep_lead_time=True), read_table(spark, data_dir, "scenarios")
    )


def what_if_lowest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 products with the fewest adjusted days of stock under every what-if plan."""
    shown = ["product_name", "category", "stock_on_hand"]
    recs = _recommendations(spark, data_dir, keep_lead_time=True)
    return inventory.lowest_days_of_stock(
        inventory.inventory_what_if(recs, read_table(spark, data_dir, "scenarios"), keep=shown)
    )


# ----------------------------------------------------------------------------- drift


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of revenue, quantity and discount: sales to 2024-12-31 against later sales."""
    return _written(drift.temporal_drift(_clean(spark, data_dir)), "drift_summary")


def approx_temporal_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """drift_report with sketch-based baseline deciles for very large baselines."""
    return drift.temporal_drift(_clean(spark, data_dir), approximate=True, accuracy=10_000)


def monthly_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of revenue, quantity and discount for each month after the cutoff."""
    return drift.monthly_drift(_clean(spark, data_dir))


def sample_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of customer recency, frequency and monetary between two seeded halves."""
    # The feature table feeds two ranked halves and several aggregates: compute it once.
    return drift.sample_drift(cut_lineage(_features(spark, data_dir)))


# ----------------------------------------------------------------------------- churn


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort active 180 to 90 days before the last sale; churned when silent since."""
    return churn.churn_labels(_clean(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of the churn cohort keeping the churn proportion."""
    return churn.stratified_split(churn_labels(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights that make churned and retained training customers count equally."""
    return churn.class_weights(stratified_split(spark, data_dir))


def churn_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per customer region over the churn cohort."""
    return churn.churn_rate_by_region(
        churn_labels(spark, data_dir), cleaning.current_shoppers(read_table(spark, data_dir, "shoppers"))
    )


# ----------------------------------------------------------------------------- forecasting


def ridge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-ridge fit on the training period, predictions for the 60-day hold-out."""
    pred, _ = forecast.ridge_backtest(_daily(spark, data_dir))
    return pred


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day recursive forecast of daily revenue from the training-only ridge model."""
    daily = cut_lineage(_daily(spark, data_dir))  # read by the model and by the forecast
    _, model = forecast.ridge_backtest(daily)
    return forecast.recursive_forecast(daily, model)


def raw_ridge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-revenue ridge baseline (12 features) on the 60-day hold-out."""
    return forecast.raw_ridge_backtest(_daily(spark, data_dir))


def gbt_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (200 x depth 4) on 16 raw-revenue features, 60-day hold-out."""
    return forecast.tree_backtest(_daily(spark, data_dir), "gbt")


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (150 x depth 8) on 16 raw-revenue features, 60-day hold-out."""
    return forecast.tree_backtest(_daily(spark, data_dir), "forest")


def _category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per category; sales are added up per product and day before products join."""
    totals = timeseries.daily_totals(_clean(spark, data_dir), ["product_id"], ["quantity"])
    cats = read_table(spark, data_dir, "products").select(
        "product_id", canonical_category("category").alias("category")
    )
    rows = totals.join(cats, on="product_id", how="inner").where(F.col("category").isNotNull())
    return timeseries.daily_sales(rows, keys=["category"], sums=["quantity"])


def category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, units and trailing means per product category."""
    return _category_daily(spark, data_dir).select(
        "category", "date", "revenue", F.col("quantity").alias("units"), "rolling_7d", "rolling_30d"
    )


def product_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per known product and calendar day, days without sales included."""
    clean = cut_lineage(_clean(spark, data_dir))
    known = clean.join(read_table(spark, data_dir, "products").select("product_id"), on="product_id", how="left_semi")
    daily = timeseries.daily_totals(known, ["product_id"], ["quantity"]).withColumnRenamed("quantity", "units")
    series = timeseries.without_gaps(daily, clean.agg(F.max("date").alias("last_date")), ["product_id"], ["units", "revenue"])
    means = {f"units_{n}d": timeseries.trailing(F.avg, "units", n, ["product_id"]) for n in (7, 30)}
    series = series.withColumns(means).withColumnRenamed("days_since", "days_since_sale")
    return _written(series.select("product_id", "date", "units", "revenue", *means, "days_since_sale"), "product_daily_demand")


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-ridge back-test and 30-day recursive forecast for every category series."""
    daily = _category_daily(spark, data_dir).select("category", "date", "revenue")
    return forecast.forecast_series(daily, keys=["category"])


def category_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the revenue forecast of every product category."""
    daily = _category_daily(spark, data_dir).drop("quantity")
    pred, _ = forecast.ridge_backtest(forecast.long_series(daily, ["category"]), ["category"])
    return forecast.forecast_metrics(pred, ["category"])


def forecast_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy that the 30-day revenue forecast would have had at every past month end."""
    return forecast.origin_backtest(cut_lineage(_daily(spark, data_dir)))


# ----------------------------------------------------------------------------- segmentation


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the six segmentation features per customer."""
    return segmentation.standardize(_features(spark, data_dir))


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and sample silhouette of k-means (10 restarts) for k = 2..9."""
    checkpoint_root(spark)
    sweep, _ = segmentation.k_sweep(standardized_features(spark, data_dir))
    return sweep


def segment_summary_from_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, name and centre of the k-means segments that the silhouette chooses."""
    feats = cut_lineage(_features(spark, data_dir))
    points = cut_lineage(segmentation.standardize(feats))
    sweep, models = segmentation.k_sweep(points)
    return _written(segmentation.named_segments(points, feats, sweep, models), "cluster_summary")


def customer_segment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every customer fits their k-means segment, and which other segment comes closest."""
    feats = cut_lineage(_features(spark, data_dir))
    points = cut_lineage(segmentation.standardize(feats))
    labels, _ = segmentation.segment(points)
    labels = cut_lineage(labels)
    names = segmentation.segment_names(feats.join(labels, on="customer_id")).select("cluster", "segment")
    fit = segmentation.cluster_fit(points, labels).join(F.broadcast(names), on="cluster")  # one name per cluster
    return _written(
        fit.select("customer_id", "cluster", "segment", "other_cluster", "silhouette", "misplaced"), "customer_segments"
    )


# ----------------------------------------------------------------------------- approximate and history


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores with sketch-based quintile edges for very large customer bases."""
    return features.approx_rfm_scores(_clean(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month (exact for small months)."""
    return explore.approx_monthly_customers(_clean(spark, data_dir))


def rfm_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM values and quintile scores of every customer as of each month end."""
    return features.rfm_month_end_snapshots(_clean(spark, data_dir))


def _leak_free_features(clean: DataFrame, products: DataFrame) -> DataFrame:
    as_of = clean.agg(F.date_sub(F.max("date"), churn.OUTCOME_DAYS).alias("ref_date"))
    feats = features.behaviour_before(clean, products, as_of)
    return churn.churn_labels(clean).join(feats, on="customer_id", how="left").select(
        "customer_id", *churn.BEHAVIOUR_FEATURES, "churned"
    )


def leak_free_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn cohort with features from sales before the outcome window only."""
    return _leak_free_features(_clean(spark, data_dir), read_table(spark, data_dir, "products"))


# ----------------------------------------------------------------------------- churn models


def _churn_training(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    feats, labels = features_and_labels(spark, data_dir)
    return churn.churn_training_table(feats, churn.stratified_split(labels), columns)


def fit_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees (200 x depth 4, rate 0.05, subsample 0.8): importances and AUC."""
    checkpoint_root(spark)
    training = _churn_training(spark, data_dir, churn.MODEL_FEATURES).persist()
    model = churn.fit_churn_model(training)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    test = churn.score(model, training.where(F.col("split") == "test")).join(
        training.select("customer_id", "churned"), on="customer_id"
    )
    auc = churn.roc_auc(test.withColumnRenamed("churn_probability", "score")).first()["auc"]
    rows = [(f, float(v), auc) for f, v in zip(churn.MODEL_FEATURES, importances)]
    training.unpersist()
    return spark.createDataFrame(rows, "feature string, importance double, test_auc double")


def _held_out_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feats, labels = features_and_labels(spark, data_dir)
    training = churn.churn_training_table(feats, churn.stratified_split(labels), churn.MODEL_FEATURES)
    return churn.score_held_out(training, feats)


def churn_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the trained churn model ranks hold-out customers, and their risk bands."""
    return _written(churn.model_report(*_held_out_scores(spark, data_dir)), "churn_metrics")


def churn_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model's scores over all customers and over both classes of the hold-out."""
    return churn.score_histogram(*_held_out_scores(spark, data_dir))


def next_quarter_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk of today's active customers in the coming quarter, and the model's hold-out scores."""
    clean = cut_lineage(_clean(spark, data_dir))
    products = read_table(spark, data_dir, "products")
    past = cut_lineage(_leak_free_features(clean, products))
    training = churn.churn_training_table(
        past.drop("churned"), churn.stratified_split(past.select("customer_id", "churned")), churn.BEHAVIOUR_FEATURES
    )
    today = clean.agg(F.max("date").alias("today"))
    active = (
        clean.crossJoin(F.broadcast(today))
        .where(F.col("date") > F.date_sub("today", churn.OUTCOME_DAYS))
        .select("customer_id")
        .distinct()
    )
    now = features.behaviour_before(clean, products, today.select(F.date_add("today", 1).alias("ref_date")))
    test, current = churn.score_held_out(training, now.join(active, on="customer_id", how="left_semi"), churn.BEHAVIOUR_FEATURES)
    scores = test.withColumn("kind", F.lit("test")).unionByName(
        current.withColumns({"kind": F.lit("current"), "churned": F.lit(None).cast("int")})
    )
    return _written(
        scores.select("kind", "customer_id", "churn_probability", churn.risk_band().alias("churn_risk"), "churned"),
        "next_quarter_churn_risk",
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean test-AUC drop when each churn feature is shuffled: ten repeats, top twelve."""
    training = cut_lineage(_churn_training(spark, data_dir, churn.MODEL_FEATURES))
    model = churn.fit_churn_model(training)
    test = training.where(F.col("split") == "test")
    return churn.permutation_importance(model, test)


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of a leaky feature set (recency, R, rfm_total) against the production set.

    Boosting is a long row of short passes that leave most cores idle, so both models are
    trained at the same time.
    """
    columns = sorted(set(churn.MODEL_FEATURES) | set(churn.LEAKY_FEATURES))
    training = cut_lineage(_churn_training(spark, data_dir, columns))
    sets = {
        "leaky": (churn.LEAKY_FEATURES, dict(rate=0.1, subsample=1.0)),
        "production": (churn.MODEL_FEATURES, dict(rate=0.05, subsample=0.8)),
    }
    aucs = churn.compare_feature_sets(training, sets)
    rows = [(name, len(cols), ", ".join(cols), aucs[name]) for name, (cols, _) in sets.items()]
    return spark.createDataFrame(rows, "feature_set string, n_features int, features string, test_auc double")


# ----------------------------------------------------------------------------- density clustering


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN (eps 0.5, min_samples 5) on the standardised segmentation features."""
    checkpoint_root(spark)
    return dbscan.dbscan(standardized_features(spark, data_dir), segmentation.SEGMENT_FEATURES, eps=0.5)


def dbscan_eps_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster count and noise share of DBSCAN for eps 0.5, 1.0, 1.5 and 2.0."""
    checkpoint_root(spark)
    return dbscan.eps_sweep(standardized_features(spark, data_dir), segmentation.SEGMENT_FEATURES)


# ----------------------------------------------------------------------------- summaries


def inventory_what_if_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per what-if plan: products that become critical and the median adjusted days of stock."""
    return inventory.inventory_what_if_summary(inventory_what_if(spark, data_dir))


def drift_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift features per status and how many means rose by more than 5%."""
    return drift.drift_summary(drift_report(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean and peak of the 30-day recursive revenue forecast, with its dates."""
    return forecast.forecast_summary(recursive_forecast(spark, data_dir))
