"""Exact, linearly interpolated quantiles without a single-task aggregate.

Spark's exact ``percentile`` merges a map of every distinct value into one task
per group, which fails once a group holds billions of distinct values.  Here equal
values are counted first, which also folds ties, and a distributed running count
tells which ranks each value holds.  The two order statistics around every target
rank are then picked in one aggregate and interpolated linearly (NumPy's default,
Spark ``percentile``, DuckDB ``quantile_cont``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.ranking import global_running_sum, join_null_safe

__all__ = ["exact_quantiles", "join_null_safe", "quantile_array", "score_by_edges"]


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Quantiles of ``value`` per group of ``keys``: one row per group and target.

    Returns ``keys..., q_index int, q double``; NULL and NaN values are ignored.
    """
    keys = list(keys)
    x = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    counts = x.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    ranked = global_running_sum(counts, ["_x"], ["_c"], keys)  # a value holds the ranks _c_cum - _c .. _c_cum - 1
    sizes = ranked.groupBy(*keys).agg(F.max("_c_cum").alias("_n"))
    placed = join_null_safe(ranked, sizes, keys)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_c_cum") - F.col("_c") <= rank) & (rank < F.col("_c_cum")), F.col("_x")))

    targets = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    picked = placed.groupBy(*keys).agg(
        F.array(
            *[
                F.struct(at(F.floor(t)).alias("low"), at(F.floor(t) + 1).alias("high"), F.max(t - F.floor(t)).alias("part"))
                for t in targets
            ]
        ).alias("_q")
    )
    low = F.col("_v.low")
    return picked.select(*keys, F.posexplode("_q").alias("q_index", "_v")).select(
        *keys, "q_index", (low + (F.coalesce("_v.high", low) - low) * F.col("_v.part")).alias("q")
    )


def quantile_array(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    name: str = "edges",
) -> DataFrame:
    """Quantiles of ``value`` per group as one ``array<double>`` column in ``probs`` order."""
    long = exact_quantiles(df, value, probs, keys)
    return long.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("q_index", "q"))),
            lambda s: s["q"],
        ).alias(name)
    )


def score_by_edges(value: str, edges: str) -> object:
    """1 + the number of edges strictly below ``value``: equal values share a score."""
    return (F.lit(1) + F.size(F.filter(F.col(edges), lambda e: e < F.col(value)))).cast("int")
