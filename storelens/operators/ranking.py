"""Global row numbers and running sums without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  Here
rows are range-partitioned on the sort key once and written to the shared work
folder with the number of their range.  Rows are then numbered inside each range
and shifted by the totals of all earlier ranges, a table of one row per range
and group.  Both steps read the same written rows, so they always agree on which
range a row belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import cut_lineage


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (a NULL group is a group)."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def _in_ranges(df: DataFrame, order: list[Column], keys: list[str], partitions: int | None) -> DataFrame:
    """``df`` with ``_range``, the number of its sort-key range, fixed by writing it."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
    return cut_lineage(ranged.withColumn("_range", F.spark_partition_id()))


def global_running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Sequence[str],
    keys: Sequence[str] = (),
    suffix: str = "_cum",
    partitions: int | None = None,
) -> DataFrame:
    """Running sums of ``values`` in ``order`` (inclusive of the current row), per key group."""
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    rows = _in_ranges(df, order, keys, partitions)
    so_far = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range", *keys).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    offsets = totals.select(
        "_range", *keys, *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    local = rows.withColumns({f"_l_{v}": F.sum(v).over(so_far) for v in values})
    summed = join_null_safe(local, offsets, ["_range", *keys])
    return summed.select(*df.columns, *[(F.col(f"_l_{v}") + F.col(f"_o_{v}")).alias(f"{v}{suffix}") for v in values])


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    keys: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (per group of ``keys``), computed distributedly.

    ``order`` must make rows unique (add a key column as the last tie-breaker) for the
    numbering to be deterministic.
    """
    counted = global_running_sum(df.withColumn("_row", F.lit(1)), order, ["_row"], keys, partitions=partitions)
    return counted.select(*df.columns, F.col("_row_cum").cast("long").alias(name))


def mark_first(
    df: DataFrame, code: str, tie: str, wanted: DataFrame, keys: Sequence[str] = (), name: str = "first", few: int = 100_000
) -> DataFrame:
    """Add ``name``: whether a row is among the first of its group by (``code``, ``tie``).

    ``wanted`` tells how many are (column ``wanted``, one row per group of ``keys``). Codes
    are hexadecimal texts such as hashes. Rows are neither sorted nor numbered: counting
    them by their first digits tells in which range the last wanted row lies, and that
    range is counted by more digits until it holds ``few`` rows, the only ones to be ranked.
    ``code`` and ``tie`` together must make rows unique.
    """
    keys = list(keys)
    cut, digits = wanted.select(*keys, F.col("wanted").alias("_left"), F.lit("").alias("_prefix")), 0
    while True:
        digits += 3
        inside = join_null_safe(df.select(*keys, code, tie), F.broadcast(cut), keys).where(F.col(code).startswith(F.col("_prefix")))
        ranges = inside.groupBy(*keys, "_left", F.substring(code, 1, digits).alias("_prefix")).agg(F.count(F.lit(1)).alias("_n"))
        so_far = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_prefix"))  # at most 4,096 ranges per group
        placed = ranges.withColumn("_end", so_far).where((F.col("_left") > F.col("_end") - F.col("_n")) & (F.col("_left") <= F.col("_end")))
        cut = cut_lineage(placed.select(*keys, (F.col("_left") - F.col("_end") + F.col("_n")).alias("_left"), "_prefix", "_n"))
        if digits >= 32 or cut.where(F.col("_n") > few).isEmpty():
            break
    last = join_null_safe(df.select(*keys, code, tie), F.broadcast(cut), keys).where(F.col(code).startswith(F.col("_prefix")))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(code, tie))
    last = last.withColumn("_place", place).where("_place = _left").select(*keys, F.struct(code, tie).alias("_last"))
    ends = join_null_safe(wanted.select(*keys), last, keys, "left") if keys else wanted.select().join(last, how="left")
    marked = join_null_safe(df, F.broadcast(ends), keys)
    return marked.withColumn(name, F.coalesce(F.struct(code, tie) <= F.col("_last"), F.lit(False))).drop("_last")
