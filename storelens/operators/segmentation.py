"""Customer segmentation: standardisation, k-means with restarts, silhouette,
cluster profiles, segment names and segment reports.

Standardisation broadcasts one row of means and population deviations.  The
silhouette is measured on a fixed, seeded sample (pairwise distances inside a
bounded sample only).  The k-means fits of a sweep share their passes (see ``kmeans``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import round_half_even, seeded_order_key
from storelens.operators import kmeans
from storelens.session import cut_lineage

SEGMENT_FEATURES = ["recency", "frequency", "monetary", "avg_order_value", "online_ratio", "category_diversity"]
# Segment names by rank of mean RFM total, best first.
SEGMENT_NAMES = ["Champions", "Loyal Customers", "Potential Loyalists", "At-Risk Customers", "Hibernating", "Lost"]


def standardize(df: DataFrame, columns: Sequence[str] = tuple(SEGMENT_FEATURES), key: str = "customer_id") -> DataFrame:
    """NULL to 0, then z = (x - mean) / population std; a constant column gives 0."""
    filled = df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    stats = filled.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns]
    )
    joined = filled.crossJoin(F.broadcast(stats))
    return joined.select(
        key,
        *[
            F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0)).alias(c)
            for c in columns
        ],
    )


def seeded_sample(df: DataFrame, size: int, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """The ``size`` rows with the smallest md5 of '<seed>:<key>' (all rows if fewer)."""
    return df.orderBy(seeded_order_key(seed, key), key).limit(size)


def _distance(columns: Sequence[str]):
    return F.sqrt(sum(((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in columns), F.lit(0.0)))


def silhouette(
    points: DataFrame,
    labels: DataFrame,
    columns: Sequence[str] = tuple(SEGMENT_FEATURES),
    sample: int = 500,
    seed: int = 42,
    key: str = "customer_id",
    label: str = "cluster",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Mean silhouette (Euclidean) on a seeded sample: ``groups..., silhouette, sample_size, clusters``.

    ``labels`` may hold several labelings (one per value of ``groups``, e.g. per k); all
    are scored on the same sample.  Pairwise distances are computed only inside the
    bounded sample.  A point alone in its cluster scores 0; fewer than two clusters give
    NULL.
    """
    groups = list(groups)
    # The sample is bounded by ``sample`` rows: write it once, every pair below reads it.
    pts = cut_lineage(
        seeded_sample(points.join(labels.select(key).distinct(), on=key, how="left_semi"), sample, seed, key)
    )
    a = pts.alias("a")
    b = pts.alias("b")
    dist = a.join(b, F.col(f"a.{key}") != F.col(f"b.{key}")).select(
        F.col(f"a.{key}").alias("_id"), F.col(f"b.{key}").alias("_other_id"), _distance(columns).alias("_d")
    )
    lab = labels.select(*groups, key, label)
    la = lab.select(*groups, F.col(key).alias("_id"), F.col(label).alias("_own"))
    lb = lab.select(*groups, F.col(key).alias("_other_id"), F.col(label).alias("_other"))
    pairs = dist.join(la, on="_id", how="inner").join(lb, on=[*groups, "_other_id"], how="inner")
    mean_d = pairs.groupBy(*groups, "_id", "_own", "_other").agg(F.avg("_d").alias("_m"))
    per_point = mean_d.groupBy(*groups, "_id", "_own").agg(
        F.max(F.when(F.col("_own") == F.col("_other"), F.col("_m"))).alias("_a"),
        F.min(F.when(F.col("_own") != F.col("_other"), F.col("_m"))).alias("_b"),
    )
    everyone = pts.select(F.col(key).alias("_id")).join(la, on="_id", how="inner")
    s = F.when(F.col("_a").isNull() | F.col("_b").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("_b") - F.col("_a"), F.greatest("_a", "_b")), F.lit(0.0))
    )
    scored = everyone.join(per_point.drop("_own"), on=[*groups, "_id"], how="left").withColumn("_s", s)
    return scored.groupBy(*groups).agg(
        F.avg("_s").alias("_mean"),
        F.count(F.lit(1)).alias("sample_size"),
        F.count_distinct("_own").alias("clusters"),
    ).select(
        *groups,
        F.when(F.col("clusters") >= 2, F.col("_mean")).alias("silhouette"),
        "sample_size",
        "clusters",
    )


def cluster_summary(
    features: DataFrame, columns: Sequence[str] = tuple(SEGMENT_FEATURES), label: str = "cluster"
) -> DataFrame:
    """Per cluster: means of the segmentation features and rfm_total (2 dp, half-even) and size."""
    return features.groupBy(label).agg(
        *[round_half_even(F.avg(c), 2).alias(c) for c in [*columns, "rfm_total"]],
        F.count(F.lit(1)).alias("size"),
    )


def segment_names(features: DataFrame, label: str = "cluster") -> DataFrame:
    """Name clusters by the descending average rank of their mean rfm_total (2 dp).

    Ties share the truncated average rank (9,9,5,5,5,1 rank 1,1,4,4,4,6); ranks above
    six are named 'Segment n'.  The table has one row per cluster, so the ranking window
    is small.
    """
    means = features.groupBy(label).agg(round_half_even(F.avg("rfm_total"), 2).alias("rfm_mean"))
    w = Window.orderBy(F.col("rfm_mean").desc())
    tie = Window.partitionBy("rfm_mean")
    ranked = means.withColumn(
        "rank", F.floor(F.rank().over(w) + (F.count(F.lit(1)).over(tie) - 1) / 2.0).cast("int")
    )
    name = F.element_at(F.array(*[F.lit(n) for n in SEGMENT_NAMES]), F.col("rank"))
    named = F.when(F.col("rank") <= len(SEGMENT_NAMES), name).otherwise(
        F.concat(F.lit("Segment "), F.col("rank").cast("string"))
    )
    return ranked.select(F.col(label).cast("int").alias(label), "rfm_mean", "rank", named.alias("segment"))


def segment_report(features: DataFrame, names: DataFrame, label: str = "cluster") -> DataFrame:
    """Per segment: customers, revenue and mean recency, frequency, spend, RFM total (1 dp)."""
    return (
        features.drop("segment")
        .join(F.broadcast(names.select(label, "segment")), on=label, how="inner")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("monetary").alias("revenue"),
            round_half_even(F.avg("recency"), 1).alias("avg_recency"),
            round_half_even(F.avg("frequency"), 1).alias("avg_frequency"),
            round_half_even(F.avg("monetary"), 1).alias("avg_monetary"),
            round_half_even(F.avg("rfm_total"), 1).alias("avg_rfm_total"),
        )
    )


def k_sweep(
    points: DataFrame,
    ks: Sequence[int] = range(2, 10),
    columns: Sequence[str] = tuple(SEGMENT_FEATURES),
    restarts: int = 10,
    seed: int = 42,
    sample: int = 500,
    key: str = "customer_id",
) -> tuple[DataFrame, DataFrame]:
    """Inertia and sample silhouette per k (best of ``restarts`` fits each).

    Returns ``(sweep, models)``: sweep rows ``k, inertia, silhouette, best`` (``best`` marks
    the first k with the highest silhouette) and the chosen centres per k.
    """
    pts = cut_lineage(kmeans.as_points(points, columns, key))
    models = kmeans.fit_many(pts, list(ks), restarts, seed)
    labels = kmeans.assign(pts, models).withColumnRenamed("_id", key)
    sil = silhouette(points, labels, columns, sample, seed, key, groups=["k"])
    sweep = models.select("k", "inertia").join(sil.select("k", "silhouette"), on="k", how="left")
    w = Window.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k"))
    return sweep.withColumn("best", F.row_number().over(w) == 1).orderBy("k"), models


def named_segments(
    points: DataFrame, features: DataFrame, sweep: DataFrame, models: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Profile, name and centre of every cluster of the k that a sweep found best, with its silhouette."""
    chosen = models.join(sweep.where("best").select("k", "silhouette"), on="k", how="inner")
    labels = kmeans.assign(kmeans.as_points(points, SEGMENT_FEATURES, key), chosen)
    labelled = cut_lineage(features.join(labels.select(F.col("_id").alias(key), "cluster"), on=key, how="inner"))
    centres = chosen.select("silhouette", F.posexplode("cents").alias("cluster", "center"))
    return (
        cluster_summary(labelled)
        .join(segment_names(labelled).select("cluster", "rank", "segment"), on="cluster", how="inner")
        .join(centres, on="cluster", how="inner")
        .select("cluster", *SEGMENT_FEATURES, "rfm_total", "size", "rank", "segment", "silhouette", "center")
    )


def cluster_fit(
    points: DataFrame, labels: DataFrame, columns: Sequence[str] = tuple(SEGMENT_FEATURES), key: str = "customer_id"
) -> DataFrame:
    """How well every point fits its cluster, and which other cluster comes closest.

    Distances are squared Euclidean. A point's mean distance to a cluster is its distance
    to the cluster's mean plus the cluster's variance, so no two points are ever paired.
    ``labels`` has ``key`` and cluster; the clusters must be few, as all are compared
    with each point. Returns key, cluster, other_cluster, silhouette and misplaced (a
    negative silhouette); the last three are null if there is one cluster only. A point
    alone in its cluster, or equal to all points of both clusters, has silhouette 0.
    """
    labelled = points.join(labels.select(key, "cluster"), on=key)
    spread = reduce(lambda x, y: x + y, [F.var_pop(c) for c in columns])
    means = F.array(*[F.avg(c) for c in columns])
    clusters = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), means.alias("mean"), spread.alias("spread"))
    table = clusters.agg(F.array_sort(F.collect_list(F.struct("cluster", "n", "mean", "spread"))).alias("_clusters"))

    def mean_distance(to: Column) -> Column:
        away = reduce(lambda x, y: x + y, [(F.col(c) - to["mean"][i]) ** 2 for i, c in enumerate(columns)])
        total = away + to["spread"]
        return F.when(total < 1e-18, 0.0).otherwise(total)  # equal points, but for rounding

    own = F.filter("_clusters", lambda c: c["cluster"] == F.col("cluster"))[0]
    others = F.filter("_clusters", lambda c: c["cluster"] != F.col("cluster"))
    nearest = F.array_min(F.transform(others, lambda c: F.struct(mean_distance(c).alias("away"), c["cluster"].alias("cluster"))))
    fitted = labelled.crossJoin(F.broadcast(table)).select(key, "cluster", nearest.alias("_b"), own["n"].alias("_n"), mean_distance(own).alias("_a"))
    a, b = F.col("_a") * F.col("_n") / (F.col("_n") - 1), F.col("_b.away")
    score = F.when(F.col("_b").isNull(), None).when((F.col("_n") == 1) | (F.greatest("_a", b) == 0), 0.0).otherwise((b - a) / F.greatest(a, b))
    return fitted.select(key, "cluster", F.col("_b.cluster").alias("other_cluster"), score.alias("silhouette")).withColumn(
        "misplaced", F.col("silhouette") < 0
    )


def segment(
    points: DataFrame,
    ks: Sequence[int] = range(2, 10),
    columns: Sequence[str] = tuple(SEGMENT_FEATURES),
    restarts: int = 10,
    seed: int = 42,
    key: str = "customer_id",
) -> tuple[DataFrame, DataFrame]:
    """Choose k by silhouette and label every customer: ``(labels, sweep)``."""
    sweep, models = k_sweep(points, ks, columns, restarts, seed, key=key)
    best = sweep.where("best").select("k")
    chosen = models.join(best, on="k", how="inner")
    pts = kmeans.as_points(points, columns, key)
    labels = kmeans.assign(pts, chosen).select(F.col("_id").alias(key), "cluster")
    return labels, sweep
