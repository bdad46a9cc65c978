"""Density-based clustering (DBSCAN) as Spark joins and aggregates.

1. Points are put into small cells whose diagonal is below eps.  All points of a cell
   with at least ``min_samples`` of them are core points of one cluster, so such a cell
   acts as a single group and its points are never paired with each other.
2. Neighbouring groups are found by an equi-join on coarse cells over the three columns
   that spread the points best.  Boxes around the groups settle most pairs; points are
   only compared where boxes leave it open (``proximity``), until the first hit.
3. Clusters are the connected groups of core points.  Each round hands the smallest
   label on to neighbours and to the label's own group, then shortens the way to it, so
   long chains settle in few rounds; rounds go on until nothing changes.
4. Clusters are numbered 0, 1, ... in order of their smallest id; a border point
   takes the lowest-numbered neighbouring cluster; everything else is noise (-1).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import round_half_even
from storelens.operators.proximity import cell, cell_side, close_groups
from storelens.operators.ranking import global_row_number
from storelens.session import cut_lineage


def spreading_columns(points: DataFrame, columns: Sequence[str], eps: float, n: int = 3) -> list[str]:
    """The ``n`` columns whose eps-wide cells put the fewest points together."""
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.floor(F.col(c) / eps).alias("cell")) for i, c in enumerate(columns)])
    sizes = points.select(F.explode(cells).alias("s")).groupBy("s.i", "s.cell").agg(F.count(F.lit(1)).cast("double").alias("n"))
    crowding = sizes.groupBy("i").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).orderBy("pairs", "i").limit(n)
    return [columns[row["i"]] for row in crowding.collect()] or list(columns)[:n]


def grouped_points(points: DataFrame, columns: Sequence[str], eps: float, min_samples: int, key: str) -> DataFrame:
    """Points with ``_group``: the smallest id of their cell if it is dense, else their own id."""
    celled = points.withColumn("_fine", cell(columns, cell_side(columns, eps)))
    dense = (
        celled.groupBy("_fine").agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_first")).where(F.col("_n") >= min_samples)
    )
    return celled.join(dense, on="_fine", how="left").select(
        key, *columns, F.coalesce("_first", key).alias("_group"), F.col("_first").isNotNull().alias("_dense")
    )


def connected(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``_group, _label``: the smallest group that each of ``nodes`` reaches over ``links`` (``u``, ``v``)."""
    both = cut_lineage(links.union(links.select("v", "u")))
    labels = cut_lineage(nodes.select("_group", F.col("_group").alias("_label")))
    while True:
        ends = both.join(labels.select(F.col("_group").alias("u"), F.col("_label").alias("lu")), on="u").join(
            labels.select(F.col("_group").alias("v"), F.col("_label").alias("lv")), on="v"
        )
        offers = (
            ends.where("lv < lu")
            .select(F.explode(F.array("u", "lu")).alias("_group"), "lv")
            .groupBy("_group")
            .agg(F.min("lv").alias("_offer"))
        )
        lower = labels.join(offers, on="_group", how="left").select(
            "_group", F.least("_label", "_offer").alias("_label"), F.col("_offer").isNotNull().alias("_moved")
        )
        lower = cut_lineage(lower)
        if lower.where("_moved").isEmpty():
            return labels
        onward = lower.select(F.col("_group").alias("_label"), F.col("_label").alias("_next"))
        labels = cut_lineage(lower.join(onward, on="_label").select("_group", F.col("_next").alias("_label")))


def dbscan(
    points: DataFrame,
    columns: Sequence[str],
    eps: float = 0.5,
    min_samples: int = 5,
    key: str = "customer_id",
) -> DataFrame:
    """``key, cluster, is_core`` for every point (noise is cluster -1)."""
    columns = list(columns)
    points = cut_lineage(grouped_points(points.select(key, *columns), columns, eps, min_samples, key))
    blocks = spreading_columns(points, columns, eps)
    sparse = points.where("not _dense")
    counts = close_groups(sparse, points, columns, eps, blocks, ["a_group"], enough=min_samples)
    flagged = cut_lineage(
        points.join(counts, F.col(key) == F.col("a_group"), "left").withColumn(
            "is_core", F.col("_dense") | F.coalesce(F.col("hits") >= min_samples, F.lit(False))
        )
    )
    core = flagged.where("is_core")
    pair = ["a_group", "b_group"]
    links = close_groups(core, core, columns, eps, blocks, pair).select(F.col("a_group").alias("u"), F.col("b_group").alias("v"))
    labels = connected(links, core.select("_group").distinct())
    smallest = core.join(labels, on="_group").groupBy("_label").agg(F.min(key).alias("_smallest"))
    numbered = global_row_number(smallest, ["_smallest"], "_num").select("_label", (F.col("_num") - 1).alias("_cluster"))
    clusters = cut_lineage(labels.join(numbered, on="_label").select("_group", "_cluster"))
    edges = close_groups(flagged.where("not is_core"), core, columns, eps, blocks, pair)
    reached = edges.join(clusters, F.col("b_group") == F.col("_group"))
    border = reached.groupBy(F.col("a_group").alias(key)).agg(F.min("_cluster").alias("_cluster"))
    found = core.join(clusters, on="_group").select(key, "_cluster").unionByName(border)
    return flagged.join(found, on=key, how="left").select(
        key, F.coalesce("_cluster", F.lit(-1)).cast("int").alias("cluster"), "is_core"
    )


def eps_sweep(
    points: DataFrame,
    columns: Sequence[str],
    eps_values: Sequence[float] = (0.5, 1.0, 1.5, 2.0),
    min_samples: int = 5,
    key: str = "customer_id",
) -> DataFrame:
    """Clusters (noise excluded) and noise share per eps."""
    # Every radius reads the same points: compute them once.
    points = cut_lineage(points.select(key, *columns))
    parts = []
    for eps in eps_values:
        labels = dbscan(points, columns, eps, min_samples, key)
        parts.append(
            labels.agg(
                F.lit(float(eps)).alias("eps"),
                F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("clusters"),
                round_half_even(F.count_if(F.col("cluster") == -1) / F.count(F.lit(1)) * 100, 1).alias("noise_pct"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
