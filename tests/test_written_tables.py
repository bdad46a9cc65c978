"""Jobs that produce a table for others return what they wrote."""

import logging

import pytest

from storelens.plans import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.clean_sales,
        jobs.build_customer_features,
        jobs.build_daily_sales,
        jobs.validate_raw_tables,
        jobs.inventory_recommendations,
        jobs.drift_report,
    ],
)
def test_result_is_read_back_from_a_written_table(spark, sf0001, job):
    out = job(spark, sf0001)
    folders = {f.rsplit("/", 1)[0] for f in out.inputFiles()}
    assert len(folders) == 1
    again = spark.read.parquet(folders.pop())
    assert again.schema == out.schema and again.count() == out.count() > 0


def test_cleaning_reports_removed_rows(spark, sf0001, caplog):
    with caplog.at_level(logging.INFO):
        kept = jobs.clean_sales(spark, sf0001).count()
    delivered = spark.read.parquet(f"{sf0001}/purchases.parquet").count()
    assert f"{delivered - kept} removed" in caplog.text
