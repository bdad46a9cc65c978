"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from storelens.plans import jobs
from tests.conftest import rows_match


@pytest.mark.parametrize("name", ["rfm_scores", "stratified_split", "drift_report", "reorder_list"])
def test_same_rows_for_any_partition_count(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, why = rows_match(few, many, rel=1e-12)
    assert ok, f"{name}: {why}"
