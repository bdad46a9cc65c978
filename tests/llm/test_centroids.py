import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import centroids as job


def slow_clusters(vectors, start, rounds):
    """Every vector is compared with every centroid in every round."""
    centres = [list(c) for c in start]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        members = {}
        for v in vectors:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, own in members.items():
            centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [nearest(v)[::-1] for v in vectors], centres


@pytest.mark.parametrize(("clusters", "spread", "rounds"), [(1, 9, 2), (3, 2, 4), (8, 50, 6), (5, 30_000_000, 3)])
def test_clusters_equal_the_plain_method(spark, clusters, spread, rounds):
    rng = np.random.default_rng(clusters)
    rows = rng.integers(-spread, spread, (300, 4))
    rows[200:] //= 10
    rows[250:] = rows[0]  # a third copy of the same vectors: ties and a crowded cluster
    start = np.concatenate([rows[:clusters - 1], rows[:1]]) if clusters > 1 else rows[:1]
    table = [(i, [int(x) for x in v], "x") for i, v in enumerate(rows)]
    vectors = spark.createDataFrame(table, "vec_id long, vector array<int>, cluster string").repartition(3)
    found, centres = job.clustered(vectors, start, rounds)
    want, slow_centres = slow_clusters(rows.tolist(), start.tolist(), rounds)
    assert centres.tolist() == slow_centres
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == dict(enumerate(want))


def test_only_vectors_with_expired_gaps_are_compared_again():
    owner, expires = np.array([0, 0, 1, 1, -1]), np.array([0.5, 3.0, 1.0, 2.0, 0.0])
    assert sorted(job.expired(owner, expires, np.array([1.0, 1.5]))) == [0, 2, 4]
    assert job.expired(owner[:4], expires[:4], np.zeros(2)) == []


def test_odd_vectors(spark):
    good = [0.1] * 64
    bad = [None, [], good[1:], [None, *good[1:]], [float("nan"), *good[1:]], [float("-inf"), *good[1:]], [1e30, *good[1:]]]
    table = spark.createDataFrame(enumerate([good, [-0.01] * 64, *bad]), "vec_id long, embedding array<double>")
    whole = table.select(job.whole_vector(F.col("embedding"), 64, 64).alias("v")).where("v is not null").collect()
    assert [r.v for r in whole] == [[6] * 64, [-1] * 64]


def test_embeddings_without_rows_and_with_few(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    rows = [(None, [0.5] * 64), (2, [0.25] * 64), (2, [0.25] * 64), (3, None)]
    for name, own, count in (("none", [], 0), ("few", rows, 3)):
        spark.createDataFrame(own, schema).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = job.embedding_clusters(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == count and all(r.distance == r.inertia == 0 for r in found)
