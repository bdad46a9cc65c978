"""Which groups of points lie within a distance of each other, without comparing all their points.

Each group is first seen as a box around its points. Two boxes whose farthest corners are
close enough need no look at the points, nor do two boxes too far apart. Only what is left
open goes on: boxes of few points are compared point by point, larger ones are cut in half
along every column, level by level. A pair of groups leaves the search with its first hits,
so two crowded neighbours are settled by a few boxes, however many points they hold.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import cut_lineage

#: Boxes that would need more comparisons than this are cut in half instead.
COMPARISONS = 1_000


def cell_side(columns: Sequence[str], eps: float) -> float:
    """The side of cells in which any two points are within ``eps``."""
    return eps / math.sqrt(len(columns)) * (1 - 1e-9)


def cell(columns: Sequence[str], side: float, level: int = 0) -> Column:
    """The cell a point lies in; each level halves its sides."""
    return F.array(*[F.floor(F.col(c) / side * 2.0**level) for c in columns])


def boxes(points: DataFrame, columns: Sequence[str], side: float, level: int = 0) -> DataFrame:
    """One row per group and cell: the number of its points and the box around them (lo_, hi_)."""
    part = points.select(F.col("_group").alias("group"), *columns, cell(columns, side, level).alias("part"))
    # Coordinates are never null; saying so keeps the comparison of boxes short.
    ends = [F.coalesce(of(c), F.lit(0.0)).alias(f"{name}_{c}") for name, of in (("lo", F.min), ("hi", F.max)) for c in columns]
    return part.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"), *ends)


def _end(df: DataFrame, end: str) -> DataFrame:
    """``df`` with names that tell the two ends of a pair apart."""
    return df.select(*[F.col(c).alias(f"{end}_{c}") for c in df.columns])


def _total(squares: list[Column]) -> Column:
    return reduce(lambda x, y: x + y, [s * s for s in squares])


def nearest(columns: Sequence[str]) -> Column:
    """The least squared distance that points of boxes ``a`` and ``b`` can have."""
    gap = lambda c: F.greatest(F.lit(0.0), F.col(f"a_lo_{c}") - F.col(f"b_hi_{c}"), F.col(f"b_lo_{c}") - F.col(f"a_hi_{c}"))
    return _total([gap(c) for c in columns])


def farthest(columns: Sequence[str]) -> Column:
    """The greatest squared distance that points of boxes ``a`` and ``b`` can have."""
    span = lambda c: F.greatest(F.col(f"a_hi_{c}") - F.col(f"b_lo_{c}"), F.col(f"b_hi_{c}") - F.col(f"a_lo_{c}"))
    return _total([span(c) for c in columns])


def _neighbours(left: DataFrame, right: DataFrame, columns: Sequence[str], blocks: Sequence[str], side: float) -> DataFrame:
    """Pairs of boxes, ``a`` and ``b``, in the same or adjoining blocks of cells."""
    across = math.ceil(math.sqrt(len(columns)) * (1 + 1e-8))  # a block is at least eps wide
    home = [F.floor(F.floor(F.col(f"lo_{c}") / side) / across) for c in blocks]
    around = [
        F.array(*[at + step for at, step in zip(home, steps, strict=True)])
        for steps in itertools.product((-1, 0, 1), repeat=len(home))
    ]
    a = _end(left.withColumn("block", F.array(*home)), "a").withColumnRenamed("a_block", "_block")
    b = _end(right.withColumn("block", F.explode(F.array(*around))), "b").withColumnRenamed("b_block", "_block")
    return _spread_join(a, b, ["_block"]).drop("_block")


def _spread_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """An equi-join over all shuffle partitions: few rows can meet in very many pairs, so their bytes must not set the tasks."""
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(tasks, *on).join(right.repartition(tasks, *on), on=list(on))


ENDS = (["a_group", "a_part"], ["b_group", "b_part"])


def close_groups(
    left: DataFrame, right: DataFrame, columns: Sequence[str], eps: float, blocks: Sequence[str], per: Sequence[str], enough: int = 1
) -> DataFrame:
    """How many pairs of a point of ``left`` and one of ``right`` lie within ``eps``.

    Both have ``_group`` and ``columns``; the points of a group lie in one cell of
    ``cell_side``. ``blocks`` are the columns used to find neighbours. Pairs are counted
    (``hits``) per left group (``per`` is ["a_group"]) or per two groups (["a_group",
    "b_group"]), which then are different groups, each pair once if ``left`` is ``right``.
    Counts are exact up to ``enough``, where the search ends; without any hit there is no row.
    """
    side, reach, per = cell_side(columns, eps), eps * eps, list(per)
    first = boxes(left, columns, side)
    met = _neighbours(first, first if left is right else boxes(right, columns, side), columns, blocks, side)
    if len(per) > 1:
        met = met.where("a_group < b_group" if left is right else "a_group != b_group")
    found, level = None, 0

    def add(hits: DataFrame) -> DataFrame:
        hits = hits.select(*per, "hits")
        return cut_lineage((hits if found is None else hits.union(found)).groupBy(*per).agg(F.sum("hits").alias("hits")))

    def unsettled(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.join(found.where(F.col("hits") >= enough), per, "left_anti"))

    while True:
        near = met.where(nearest(columns) <= reach).withColumns(
            {"pairs": F.col("a_n") * F.col("b_n"), "within": farthest(columns) <= reach}
        )
        near = cut_lineage(near.select(*ENDS[0], *ENDS[1], "pairs", "within"))
        found = add(near.where("within").withColumnRenamed("pairs", "hits"))
        undecided = unsettled(near.where("not within").drop("within"))
        apart = _total([F.col(f"a_{c}") - F.col(f"b_{c}") for c in columns])
        few = undecided.where(F.col("pairs") <= COMPARISONS).join(_members(left, columns, side, level, "a"), ENDS[0])
        compared = _spread_join(few, _members(right, columns, side, level, "b"), ENDS[1])
        found = add(compared.where(apart <= reach).withColumn("hits", F.lit(1)))
        crowded = unsettled(undecided.where(F.col("pairs") > COMPARISONS).drop("pairs"))
        if crowded.isEmpty():
            return found
        level += 1
        halved = crowded.join(_halves(left, crowded, columns, side, level, "a"), ENDS[0])
        met = (
            _spread_join(halved, _halves(right, crowded, columns, side, level, "b"), ENDS[1])
            .drop("a_part", "b_part")
            .withColumnsRenamed({"a_half": "a_part", "b_half": "b_part"})
        )


def _members(points: DataFrame, columns: Sequence[str], side: float, level: int, end: str) -> DataFrame:
    """Points by group and cell."""
    own = points.select(F.col("_group").alias("group"), cell(columns, side, level).alias("part"), *columns)
    return _end(own, end)


def _halves(points: DataFrame, crowded: DataFrame, columns: Sequence[str], side: float, level: int, end: str) -> DataFrame:
    """The boxes one level down of all groups still in the search, by the box they are cut from."""
    groups = crowded.select(F.col(f"{end}_group").alias("_group")).distinct()
    smaller = boxes(points.join(groups, "_group", "left_semi"), columns, side, level)
    parent = F.transform("part", lambda at: F.shiftright(at, 1))
    return _end(smaller.withColumn("parent", parent), end).withColumnsRenamed(
        {f"{end}_part": f"{end}_half", f"{end}_parent": f"{end}_part"}
    )
