import numpy as np
import pytest

from storelens.llm import fixity as job

SCHEMA = "file string, offset long, content string, digest int"


def archive(rng):
    """Made-up records laid end to end in three files, one of them large."""
    rows = []
    for name, n in (("a", 300), ("b", 20), ("c", 1)):
        at = 0
        for i in range(n):
            text = f"{name}{i}" * int(rng.integers(1, 2000))
            rows.append((name, at, text, 0))
            at += len(text)
    return rows


def faults(spark, left, right):
    frames = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (left, right)]
    return sorted(tuple(r) for r in job.audit(*frames).collect())


def test_finds_each_deliberately_damaged_record(spark):
    rows = archive(np.random.default_rng(0))
    broken = list(rows)
    broken[7] = (*rows[7][:2], rows[7][2] + "x", 0)
    broken[250] = (*rows[250][:2], None, 0)
    del broken[310]
    broken.append(("d", 5, "new", 0))
    want = [(*rows[7][:2], "changed"), (*rows[250][:2], "changed"), ("b", rows[310][1], "missing"), ("d", 5, "surplus")]
    assert faults(spark, rows, broken) == sorted(want)


def test_equal_empty_null_and_repeated_places(spark):
    rows = [("a", 0, "x", 1), ("a", 0, "y", 1), ("a", 0, "x", 1), (None, None, "z", 1), ("a", 9, None, 1)]
    assert faults(spark, rows, rows[::-1]) == []
    assert faults(spark, [], []) == []
    assert faults(spark, rows, rows[1:]) == [("a", 0, "changed")]
    assert faults(spark, rows, rows[:3]) == [("", -1, "missing"), ("a", 9, "missing")]


@pytest.mark.parametrize("moved", [1, 10**7])
def test_a_moved_record_is_missing_and_surplus(spark, moved):
    assert faults(spark, [("a", 5, "x", 0)], [("a", 5 + moved, "x", 0)]) == [("a", 5, "missing"), ("a", 5 + moved, "surplus")]
