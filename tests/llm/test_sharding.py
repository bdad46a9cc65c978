from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.llm import sharding as job


@pytest.mark.parametrize("total", [1, 2, 3, 7, 12, 64, 1000, 4099])
def test_places_are_a_permutation_with_an_inverse(spark, total):
    n = F.lit(total)
    place = job.shuffled_place(F.col("id"), n, seed=5)
    got = spark.range(total).select("id", place.alias("place"), job.shuffled_place(F.col("id"), n, seed=6).alias("other"))
    rows = got.withColumn("back", job.source_row(F.col("place"), n, seed=5)).collect()
    assert sorted(r.place for r in rows) == list(range(total))
    assert all(r.back == r.id for r in rows)
    if total >= 64:
        assert sum(r.place == r.id for r in rows) < total / 8
        assert sum(r.place == r.other for r in rows) < total / 8
        # Neighbours must not stay together: every shard draws from both halves of the table.
        for shard in range(8):
            low = [r.id < total / 2 for r in rows if r.place % 8 == shard]
            assert 0 < sum(low) < len(low)


def test_huge_tables_walk_inside_exact_integers(spark):
    total = 10**14 + 3
    ids = spark.range(total - 500, total)
    place = job.shuffled_place(F.col("id"), F.lit(total), 1)
    rows = ids.select("id", place.alias("place")).withColumn("back", job.source_row(F.col("place"), F.lit(total), 1)).collect()
    assert all(0 <= r.place < total and r.back == r.id for r in rows)
    assert len({r.place for r in rows}) == 500


def documents(spark):
    rows = [(i, f"text {i}", "x", i) for i in range(300)]
    rows += [(7, "again", "x", 0)] * 200 + [(None, None, None, None), (None, "", "y", 1), (301, "é" * 50_000, "y", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, slot string, row int")


def test_shards_are_level_gapless_and_reproducible(spark):
    docs = documents(spark)
    got = job.sharded(docs.repartition(7), ["doc_id", "text"], shards=8).collect()
    assert len(got) == docs.count() and sorted(r.row for r in got) == list(range(len(got)))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    again = job.sharded(docs.repartition(3), ["doc_id", "text"], shards=8).collect()
    place = lambda rows: sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in rows)
    assert place(again) == place(got)


def test_few_and_no_rows(spark):
    docs = documents(spark)
    assert job.sharded(docs.limit(0), ["doc_id"]).count() == 0
    assert [(r.shard, r.slot) for r in job.sharded(docs.limit(1), ["doc_id"]).collect()] == [(0, 0)]
