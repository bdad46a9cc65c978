"""Customer features: RFM values and quintile scores, behaviour, categories, demographics.

Everything per customer comes out of one fused aggregate over clean rows
(partial aggregation first, so the house account's huge group is combined
map-side).  Quintile edges are exact and computed distributedly
(:mod:`storelens.operators.quantiles`), then broadcast as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import canonical_category, is_online, money_sum
from storelens.operators.quantiles import quantile_array, score_by_edges
from storelens.session import cut_lineage

QUINTILES = [0.2, 0.4, 0.6, 0.8]
GENDER_CODES = {"M": 0, "F": 1, "Other": 2}
TIER_CODES = {"Bronze": 0, "Silver": 1, "Gold": 2, "Platinum": 3}


def reference_date(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Latest clean date (``ref_date``), one row (per key)."""
    return clean.groupBy(*keys).agg(F.max("date").alias("ref_date"))


def customer_aggregates(clean: DataFrame, keep_null: bool = False) -> DataFrame:
    """One fused aggregate per customer_id over clean rows (NULL ids dropped unless ``keep_null``)."""
    rows = clean if keep_null else clean.where(F.col("customer_id").isNotNull())
    return (
        rows.groupBy("customer_id")
        .agg(
            F.max("date").alias("last_date"),
            F.min("date").alias("first_date"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("revenue").alias("monetary"),
            F.count("revenue").alias("_rev_n"),
            F.avg(is_online("channel")).alias("online_ratio"),
            F.avg("discount").alias("avg_discount_used"),
        )
    )


def customer_totals(clean: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`customer_aggregates` with ``category_diversity``, the NULL customer included.

    Clean sales are costly to derive and are read once only: they are added up per customer
    and category, then per customer.
    """
    categories = products.groupBy("product_id").agg(
        F.sort_array(F.collect_set(canonical_category("category"))).alias("_categories")
    )
    parts = (
        clean.join(categories, on="product_id", how="left")
        .groupBy("customer_id", "_categories")
        .agg(
            F.max("date").alias("last_date"),
            F.min("date").alias("first_date"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("revenue").alias("monetary"),
            F.count("revenue").alias("_rev_n"),
            F.sum(is_online("channel")).alias("_online"),
            F.sum("discount").alias("_discount"),
            F.count("discount").alias("_discount_n"),
        )
    )
    return parts.groupBy("customer_id").agg(
        F.max("last_date").alias("last_date"),
        F.min("first_date").alias("first_date"),
        F.sum("frequency").alias("frequency"),
        money_sum("monetary").alias("monetary"),
        F.sum("_rev_n").alias("_rev_n"),
        (F.sum("_online") / F.sum("frequency")).alias("online_ratio"),
        F.try_divide(F.sum("_discount"), F.sum("_discount_n")).alias("avg_discount_used"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_categories")))).cast("long").alias("category_diversity"),
    )


def rfm(clean: DataFrame, as_of: DataFrame | None = None, aggregates: DataFrame | None = None) -> DataFrame:
    """Recency (days from last purchase to reference date + 1), frequency, monetary.

    ``as_of`` is a one-row frame with ``ref_date``; by default the latest clean date.
    ``aggregates`` reuses an already built :func:`customer_aggregates` frame.
    """
    if aggregates is None:
        # Aggregate once with the NULL-id group kept; the latest clean date is read off the
        # per-customer aggregate instead of the raw rows.
        everyone = customer_aggregates(clean, keep_null=True)
        aggregates = everyone.where(F.col("customer_id").isNotNull())
        if as_of is None:
            as_of = everyone.agg(F.max("last_date").alias("ref_date"))
    ref = as_of if as_of is not None else reference_date(clean)
    agg = aggregates.crossJoin(F.broadcast(ref))
    return agg.select(
        "customer_id",
        (F.datediff("ref_date", "last_date") + 1).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary"),
    )


def rfm_edges(rfm_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact quintile edges of recency, frequency and monetary (per key), as arrays."""
    keys = list(keys)
    long = rfm_df.select(
        *keys,
        F.col("recency").cast("double").alias("recency"),
        F.col("frequency").cast("double").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    ).unpivot(keys, ["recency", "frequency", "monetary"], "measure", "value")
    edges = quantile_array(long, "value", QUINTILES, keys=[*keys, "measure"])
    def pick(measure: str):
        return F.max(F.when(F.col("measure") == measure, F.col("edges")))

    return edges.groupBy(*keys).agg(
        pick("recency").alias("r_edges"), pick("frequency").alias("f_edges"), pick("monetary").alias("m_edges")
    )


def score_rfm(rfm_df: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add R, F, M (1-5), rfm_score text and rfm_total (3-15) from quintile edges.

    Score = 1 + edges strictly below the value; R is 6 minus the recency score.
    """
    keys = list(keys)
    joined = rfm_df.crossJoin(F.broadcast(edges)) if not keys else rfm_df.join(edges, on=keys, how="inner")
    scored = joined.select(
        *rfm_df.columns,
        (F.lit(6) - score_by_edges("recency", "r_edges")).cast("int").alias("R"),
        score_by_edges("frequency", "f_edges").alias("F"),
        score_by_edges("monetary", "m_edges").alias("M"),
    )
    return scored.withColumn(
        "rfm_score", F.concat(F.col("R").cast("string"), F.col("F").cast("string"), F.col("M").cast("string"))
    ).withColumn("rfm_total", (F.col("R") + F.col("F") + F.col("M")).cast("int"))


def rfm_scores(clean: DataFrame, aggregates: DataFrame | None = None, as_of: DataFrame | None = None) -> DataFrame:
    """RFM values and quintile scores for every buying customer (orphan ids included)."""
    base = rfm(clean, as_of=as_of, aggregates=aggregates)
    return score_rfm(base, rfm_edges(base)).select(
        "customer_id", "recency", "frequency", "monetary", "R", "F", "M", "rfm_score", "rfm_total"
    )


def customer_behaviour(clean: DataFrame, aggregates: DataFrame | None = None) -> DataFrame:
    """Mean order value, order count, online share, mean discount and lifetime days."""
    agg = aggregates if aggregates is not None else customer_aggregates(clean)
    return agg.select(
        "customer_id",
        (F.col("monetary") / F.col("_rev_n")).alias("avg_order_value"),
        F.col("frequency").cast("long").alias("total_orders"),
        F.col("online_ratio").cast("double"),
        F.col("avg_discount_used").cast("double"),
        F.datediff("last_date", "first_date").cast("int").alias("customer_lifetime_days"),
    )


def category_diversity(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct canonical categories bought per customer (inner join to products).

    Rows are first reduced to distinct (customer, product) pairs, so a hot customer's
    millions of rows collapse before the product join shuffles.
    """
    pairs = clean.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
    cats = products.select("product_id", canonical_category("category").alias("category"))
    return (
        pairs.join(cats, on="product_id", how="inner")
        .groupBy("customer_id")
        .agg(F.count_distinct("category").alias("category_diversity"))
    )


def encode_demographics(df: DataFrame) -> DataFrame:
    """gender_enc (M/F/Other 0/1/2), loyalty_enc (Bronze..Platinum 0..3), region_enc.

    Unknown gender or tier values are NULL.  region_enc is the alphabetical index of the
    region among the values present in ``df`` (NULL region is -1).
    """

    def code(column: str, mapping: dict[str, int]):
        expr = None
        for k, v in mapping.items():
            expr = (F.when(F.col(column) == k, F.lit(v)) if expr is None else expr.when(F.col(column) == k, F.lit(v)))
        return expr.cast("int")

    regions = (
        df.select("region")
        .where(F.col("region").isNotNull())
        .distinct()
        .withColumn("region_enc", (F.dense_rank().over(Window.orderBy("region")) - 1).cast("int"))
    )
    return (
        df.withColumn("gender_enc", code("gender", GENDER_CODES))
        .withColumn("loyalty_enc", code("loyalty_tier", TIER_CODES))
        .join(regions, on="region", how="left")
        .withColumn("region_enc", F.coalesce(F.col("region_enc"), F.lit(-1)).cast("int"))
    )


FEATURE_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "R",
    "F",
    "M",
    "rfm_score",
    "rfm_total",
    "age",
    "gender",
    "region",
    "loyalty_tier",
    "avg_order_value",
    "total_orders",
    "online_ratio",
    "avg_discount_used",
    "customer_lifetime_days",
    "category_diversity",
    "gender_enc",
    "region_enc",
    "loyalty_enc",
]


def customer_features(clean: DataFrame, shoppers_current: DataFrame, products: DataFrame) -> DataFrame:
    """One row per purchasing customer with a current shopper record: 22 feature columns.

    Quintiles are scored over all buying customers before the shopper join.
    """
    everyone = cut_lineage(customer_totals(clean, products))
    aggregates = everyone.where(F.col("customer_id").isNotNull())
    ref = everyone.agg(F.max("last_date").alias("ref_date"))
    scores = rfm_scores(clean, aggregates, ref)
    behaviour = customer_behaviour(clean, aggregates)
    demo = shoppers_current.select("customer_id", "age", "gender", "region", "loyalty_tier")
    joined = (
        scores.join(demo, on="customer_id", how="inner")
        .join(behaviour, on="customer_id", how="inner")
        .join(aggregates.select("customer_id", "category_diversity"), on="customer_id", how="inner")
    )
    return encode_demographics(joined).select(*FEATURE_COLUMNS)


def approx_rfm_scores(clean: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """RFM scores with sketch-based quintile edges (rank error at most 1/accuracy).

    For customer bases too large for exact edges: one aggregate with a quantile
    sketch per measure, no bracket pass.
    """
    base = rfm(clean)
    edges = base.agg(
        F.percentile_approx(F.col("recency").cast("double"), QUINTILES, accuracy).alias("r_edges"),
        F.percentile_approx(F.col("frequency").cast("double"), QUINTILES, accuracy).alias("f_edges"),
        F.percentile_approx(F.col("monetary").cast("double"), QUINTILES, accuracy).alias("m_edges"),
    )
    return score_rfm(base, edges).select(
        "customer_id", "recency", "frequency", "monetary", "R", "F", "M", "rfm_score", "rfm_total"
    )


def rfm_month_end_snapshots(clean: DataFrame) -> DataFrame:
    """RFM values and quintile scores of every customer as of each month end.

    Rows are first reduced to one per (customer, month); cumulative sums over each
    customer's months give the snapshot values, and edges are computed per month end
    over that snapshot's customers.
    """
    everyone = clean.groupBy("customer_id", F.last_day("date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.round(F.col("revenue") * 100).cast("long")).alias("_cents"),
        F.max("date").alias("_last"),
    )
    span = everyone.agg(F.max("month_end").alias("_hi"))  # sales without a customer count as months too
    monthly = everyone.where(F.col("customer_id").isNotNull())
    firsts = monthly.groupBy("customer_id").agg(F.min("month_end").alias("_first")).crossJoin(F.broadcast(span))
    grid = firsts.select(
        "customer_id",
        F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    ).select("customer_id", F.last_day("_m").alias("month_end"))
    w = Window.partitionBy("customer_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    snap = (
        grid.join(monthly, on=["customer_id", "month_end"], how="left")
        .select(
            "customer_id",
            "month_end",
            F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w).cast("long").alias("frequency"),
            (F.sum(F.coalesce(F.col("_cents"), F.lit(0))).over(w).cast("double") / 100.0).alias("monetary"),
            F.max("_last").over(w).alias("_last"),
        )
        .select(
            "month_end",
            "customer_id",
            (F.datediff("month_end", "_last") + 1).cast("int").alias("recency"),
            "frequency",
            "monetary",
        )
    )
    edges = rfm_edges(snap, keys=["month_end"])
    return score_rfm(snap, edges, keys=["month_end"]).select(
        "month_end", "customer_id", "recency", "frequency", "monetary", "R", "F", "M", "rfm_total"
    )


def behaviour_before(clean: DataFrame, products: DataFrame, as_of: DataFrame) -> DataFrame:
    """Behaviour features from clean rows dated before ``as_of.ref_date`` only (no label leakage)."""
    early = clean.crossJoin(F.broadcast(as_of)).where(F.col("date") < F.col("ref_date")).drop("ref_date")
    agg = customer_aggregates(early)
    behaviour = customer_behaviour(early, agg)
    diversity = category_diversity(early, products)
    return (
        agg.select("customer_id", F.col("frequency").cast("long").alias("frequency"), "monetary")
        .join(behaviour, on="customer_id", how="inner")
        .join(diversity, on="customer_id", how="left")
        .withColumn("category_diversity", F.coalesce(F.col("category_diversity"), F.lit(0)).cast("long"))
    )
