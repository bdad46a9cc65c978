"""Population stability index (PSI) between a baseline and current values.

Inputs are long tables ``(feature, value)``: many features, and for the current
side any extra grouping (e.g. month), are scored in one pass.  Baseline decile
edges come from :func:`exact_quantiles` (or a sketch when approximate edges are
enough); only the edge arrays, one per feature, are broadcast.

Bins follow the usual histogram rule: the distinct edges ``e0 < ... < ek``
form k bins, left-closed with the last one closed; values outside fall in no
bin yet count in the totals; 0.0001 is added to every bin count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import round_half_even, seeded_order_key
from storelens.operators.quantiles import quantile_array
from storelens.operators.ranking import mark_first

DECILES = [i / 10 for i in range(11)]
SMOOTHING = 0.0001
DRIFT_CUTOFF = dt.date(2024, 12, 31)


def drift_status(psi: Column) -> Column:
    """< 0.1 Stable, < 0.25 Monitor, else DRIFT DETECTED (NULL stays NULL)."""
    return (
        F.when(psi.isNull(), F.lit(None))
        .when(psi < 0.1, F.lit("Stable"))
        .when(psi < 0.25, F.lit("Monitor"))
        .otherwise(F.lit("DRIFT DETECTED"))
    )


def baseline_edges(baseline: DataFrame, approximate: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Distinct decile edges per feature: ``feature, edges array<double>``."""
    if approximate:
        edges = baseline.groupBy("feature").agg(
            F.percentile_approx(F.col("value").cast("double"), DECILES, accuracy).alias("edges")
        )
    else:
        edges = quantile_array(baseline, "value", DECILES, keys=["feature"])
    return edges.select("feature", F.array_distinct(F.array_sort("edges")).alias("edges"))


def _bin_index(value: Column, edges: Column) -> Column:
    """0-based bin of ``value`` among the distinct edges; NULL when outside or no bins."""
    k = F.size(edges) - 1
    idx = F.size(F.filter(edges, lambda e: e <= value)) - 1
    inside = (k >= 1) & (value >= F.element_at(edges, 1)) & (value <= F.element_at(edges, -1))
    return F.when(inside, F.least(idx, k - 1))


def psi(
    baseline: DataFrame,
    current: DataFrame,
    groups: Sequence[str] = (),
    approximate: bool = False,
    accuracy: int = 100_000,
) -> DataFrame:
    """PSI per feature (and per current-side group): ``groups..., feature, psi, status``.

    ``baseline`` and ``current`` are long ``(feature, value)`` tables; NULL values are
    dropped.  An empty side gives NULL; a constant baseline (no bins) gives 0.
    """
    groups = list(groups)
    base = baseline.where(F.col("value").isNotNull())
    cur = current.where(F.col("value").isNotNull())
    edges = baseline_edges(base, approximate, accuracy)

    def counts(df: DataFrame, keys: list[str], prefix: str) -> tuple[DataFrame, DataFrame]:
        tagged = df.join(F.broadcast(edges), on="feature", how="inner").withColumn(
            "_bin", _bin_index(F.col("value").cast("double"), F.col("edges"))
        )
        per_bin = tagged.where(F.col("_bin").isNotNull()).groupBy(*keys, "feature", "_bin").agg(
            F.count(F.lit(1)).alias(f"{prefix}_cnt")
        )
        totals = df.groupBy(*keys, "feature").agg(F.count(F.lit(1)).alias(f"{prefix}_tot"))
        return per_bin, totals

    b_bins, b_tot = counts(base, [], "b")
    c_bins, c_tot = counts(cur, groups, "c")

    # Every (group, feature) on the current side gets the baseline's full bin spine.
    bins = F.when(F.size("edges") >= 2, F.sequence(F.lit(0), F.size("edges") - 2)).otherwise(
        F.array().cast("array<int>")
    )
    spine = edges.select("feature", F.explode(bins).alias("_bin"))
    cells = (
        c_tot.join(b_tot, on="feature", how="left")
        .join(spine, on="feature", how="left")
        .join(b_bins, on=["feature", "_bin"], how="left")
        .join(c_bins, on=[*groups, "feature", "_bin"], how="left")
    )
    e = (F.coalesce(F.col("b_cnt"), F.lit(0)) + SMOOTHING) / F.col("b_tot")
    a = (F.coalesce(F.col("c_cnt"), F.lit(0)) + SMOOTHING) / F.col("c_tot")
    term = F.when(F.col("_bin").isNotNull(), (a - e) * F.log(a / e))
    out = cells.groupBy(*groups, "feature").agg(
        F.coalesce(F.sum(term), F.lit(0.0)).alias("_psi"),
        F.max("b_tot").alias("_btot"),
    )
    value = F.when(F.col("_btot").isNull() | (F.col("_btot") == 0), F.lit(None)).otherwise(
        round_half_even("_psi", 4)
    )
    return out.select(*groups, "feature", value.alias("psi")).withColumn("status", drift_status(F.col("psi")))


def drift_table(
    baseline: DataFrame, current: DataFrame, approximate: bool = False, accuracy: int = 100_000
) -> DataFrame:
    """PSI, status, baseline and current means and % change per feature."""
    scores = psi(baseline, current, approximate=approximate, accuracy=accuracy)
    ref = baseline.where(F.col("value").isNotNull()).groupBy("feature").agg(F.avg("value").alias("ref_mean"))
    cur = current.where(F.col("value").isNotNull()).groupBy("feature").agg(F.avg("value").alias("cur_mean"))
    feats = baseline.select("feature").union(current.select("feature")).distinct()
    return (
        feats.join(scores, on="feature", how="left")
        .join(ref, on="feature", how="left")
        .join(cur, on="feature", how="left")
        .select(
            "feature",
            "psi",
            "status",
            "ref_mean",
            "cur_mean",
            F.when(F.col("ref_mean") == 0, F.lit(None))
            .otherwise((F.col("cur_mean") - F.col("ref_mean")) / F.col("ref_mean") * 100)
            .alias("pct_change"),
        )
    )


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """``(ids..., feature, value)`` rows for the given numeric columns."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(f"{prefix}{c}") for c in columns])
    return wide.unpivot(list(ids), [F.col(f"`{prefix}{c}`") for c in columns], "feature", "value")


SALES_DRIFT_COLUMNS = ["revenue", "quantity", "discount"]


def temporal_drift(
    cleaned: DataFrame,
    cutoff: dt.date = DRIFT_CUTOFF,
    columns: Sequence[str] = tuple(SALES_DRIFT_COLUMNS),
    approximate: bool = False,
    accuracy: int = 100_000,
) -> DataFrame:
    """Baseline = sales dated <= cutoff, current = later sales; one row per column."""
    long = to_long(cleaned.withColumn("_base", F.col("date") <= F.lit(cutoff)), columns, ["_base"])
    base = long.where(F.col("_base")).drop("_base")
    cur = long.where(~F.col("_base")).drop("_base")
    return drift_table(base, cur, approximate, accuracy)


def monthly_drift(
    clean: DataFrame,
    cutoff: dt.date = DRIFT_CUTOFF,
    columns: Sequence[str] = tuple(SALES_DRIFT_COLUMNS),
) -> DataFrame:
    """PSI per calendar month after the cutoff against the baseline period."""
    tagged = clean.withColumn("month_start", F.trunc("date", "month")).withColumn("_base", F.col("date") <= F.lit(cutoff))
    long = to_long(tagged, columns, ["month_start", "_base"])
    base = long.where(F.col("_base")).select("feature", "value")
    cur = long.where(~F.col("_base")).select("month_start", "feature", "value")
    return psi(base, cur, groups=["month_start"]).select("month_start", "feature", "psi", "status")


def seeded_half(df: DataFrame, key: str, seed: int) -> DataFrame:
    """The floor(n/2) rows with the smallest md5 of '<seed>:<key>'."""
    half = df.agg(F.floor(F.count(F.lit(1)) / 2).alias("wanted"))
    marked = mark_first(df.withColumn("_h", seeded_order_key(seed, key)), "_h", key, half, name="_half")
    return marked.where("_half").drop("_h", "_half")


def sample_drift(
    features: DataFrame,
    columns: Sequence[str] = ("recency", "frequency", "monetary"),
    seeds: tuple[int, int] = (42, 99),
    key: str = "customer_id",
) -> DataFrame:
    """Sampling-noise check: PSI between two seeded, overlapping halves of customers."""
    a = to_long(seeded_half(features, key, seeds[0]), columns, prefix="customer.")
    b = to_long(seeded_half(features, key, seeds[1]), columns, prefix="customer.")
    return drift_table(a, b)


def drift_summary(results: DataFrame, rise_pct: float = 5.0) -> DataFrame:
    """Features per status and how many means rose by more than ``rise_pct`` percent."""
    return results.agg(
        F.count(F.lit(1)).alias("features"),
        F.count_if(F.col("status") == "Stable").alias("stable"),
        F.count_if(F.col("status") == "Monitor").alias("monitor"),
        F.count_if(F.col("status") == "DRIFT DETECTED").alias("drift"),
        F.count_if(F.col("pct_change") > rise_pct).alias("rising"),
    )


__all__ = [
    "baseline_edges",
    "drift_status",
    "drift_summary",
    "drift_table",
    "monthly_drift",
    "psi",
    "sample_drift",
    "seeded_half",
    "temporal_drift",
    "to_long",
]
