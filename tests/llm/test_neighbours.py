import numpy as np
from pyspark.sql import functions as F

from storelens.llm import neighbours as job

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    out = {}
    good = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    for q, v in good:
        if q % 5 == 0:
            scored = [(-sum(np.float64(np.float32(a)) * np.float64(np.float32(b)) for a, b in zip(v, w)), i) for i, w in good if i != q]
            out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_small_table_is_answered_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype("f4")]) for i in range(60)]
    rows += [(i, rows[5][1]) for i in range(60, 90)]  # ties
    rows += [(100, None), (105, [0.0] * 6), (110, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (115, [float("nan")] * 6), (120, [float("inf")] * 6)]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)
    assert found(job.nearest_neighbours(df, F.col("vec_id") % 5 == 0, k=7, target_recall=1.0)) == brute(rows, 7)


def test_fewer_rows_than_wanted_and_empty(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], ""), (5, [0.5, 0.5], ""), (None, [1.0, 1.0], "")], SCHEMA)
    assert found(job.nearest_neighbours(df, F.col("vec_id") % 5 == 0)) == {0: [(5, 0.5)], 5: [(0, 0.5)]}
    assert job.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_recall_and_whole_leaves(spark, monkeypatch):
    """One vector fills a third of the table; its leaf is cut into blocks."""
    monkeypatch.setattr(job, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    data = (centres[rng.integers(0, 20, 3000)] + 0.7 * rng.normal(size=(3000, 16))).astype("f4")
    data[2000:] = data[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    df = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)
    got = found(job.nearest_neighbours(df, F.col("vec_id") % 50 == 0, k=10))
    exact = np.float64(data[::50]) @ np.float64(data).T
    hits = 0
    for q, best in zip(range(0, 3000, 50), exact, strict=True):
        best[q] = -np.inf
        assert len(got[q]) == 10
        hits += sum(s >= np.sort(best)[-10] - 1e-9 for _, s in got[q])
    assert hits >= 0.9 * 600


def test_a_repeated_query_row_asks_once(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=4).astype("f4")]) for i in range(30)]
    once = found(job.nearest_neighbours(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), F.col("vec_id") == 5, k=8))
    again = spark.createDataFrame([(*r, "") for r in [*rows, rows[5]]], SCHEMA)
    assert found(job.nearest_neighbours(again, F.col("vec_id") == 5, k=8)) == once and len(once[5]) == 8


def test_tasks_pass_on_only_their_best_results(spark):
    rows = [(q, i, float((i * 7919 + q) % 101)) for q in range(3) for i in range(400)]
    df = spark.createDataFrame(rows, job.RESULT).coalesce(1)
    for held in (50, 10_000):
        fewer = job._best_of_task(df, 5, held)
        assert found(job._merge(fewer, 5)) == found(job._merge(df, 5))
    assert fewer.count() == 15
