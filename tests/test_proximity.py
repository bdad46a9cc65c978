"""Groups of points within a distance: the work stays small however many points two crowded groups hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.operators import proximity


def test_crowded_neighbours_are_not_compared_point_by_point(spark, monkeypatch):
    side = proximity.cell_side(["x", "y"], 1.0)
    spread = [F.expr(f"(id % {n}) / {n}d") * side for n in (17, 19)]
    # Three crowded cells in a row: the outer two are near each other as boxes, and some of their points are.
    cells = F.explode(F.array(*[F.struct(F.lit(g).alias("_group"), F.lit(at * side).alias("at")) for g, at in (("a", 0), ("b", 1), ("c", 2))]))
    points = spark.range(300).select(cells.alias("cell"), *[s.alias(c) for s, c in zip(spread, "xy", strict=True)])
    points = points.select("cell._group", (F.col("x") + F.col("cell.at")).alias("x"), "y").localCheckpoint()
    compared, cut = [], proximity.cut_lineage

    def watched(df):
        written = cut(df)
        if set(df.columns) == {"a_group", "a_part", "b_group", "b_part", "pairs"}:
            small = written.where(F.col("pairs") <= proximity.COMPARISONS)
            compared.append(small.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0])
        return written

    monkeypatch.setattr(proximity, "cut_lineage", watched)
    found = proximity.close_groups(points, points, ["x", "y"], 1.0, ["x", "y"], ["a_group", "b_group"])
    assert {(r["a_group"], r["b_group"]) for r in found.collect()} == {("a", "b"), ("b", "c"), ("a", "c")}
    assert 0 < len(compared) and sum(compared) < 300 * 300 / 4
