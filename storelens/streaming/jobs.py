"""Streaming jobs over a landing folder of purchase deliveries.

* daily revenue and customer RFM state: each micro-batch is merged into a
  per-transaction ledger (``TransactionLedger``) with Spark joins; corrections
  retract the replaced version's contribution, so totals stay exact;
* quality counts: rule-breaking rows per load day, a streaming aggregate.

Every streaming query keeps its own checkpoint, so a stopped job restarts
where it left off.  Results are published as new snapshot folders plus an
appended commit record; readers take the newest committed snapshot, so a stop
never leaves a half-written table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.cleaning import DATE_FROM, DATE_TO
from storelens.session import state_path
from storelens.sources.commits import CommitLog
from storelens.sources.landing import read_landed_stream, run_stream, table_files
from storelens.streaming.transactions import TransactionLedger, clean_rule, revenue_positive


def publish_snapshots(root: str):
    """foreachBatch writer: each batch's full result becomes a new committed snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot = f"{root}/batch={batch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(snapshot)
        CommitLog(batch.sparkSession, root).add(int(batch_id), {"rows": snapshot})

    return write


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot under ``root`` (empty when nothing was committed)."""
    newest = CommitLog(spark, root).latest()
    return spark.read.schema(schema).parquet(newest["folders"]["rows"]) if newest else spark.createDataFrame([], schema)


def daily_revenue_stream(spark: SparkSession, landing: str, work: str, files_per_trigger: int = 1000) -> DataFrame:
    """Run (or resume) the daily revenue ledger under ``work``; returns the current totals."""
    ledger = TransactionLedger(spark, f"{work}/ledger", revenue_positive(), ["date"])
    run_stream(read_landed_stream(spark, landing, files_per_trigger), ledger.writer(), f"{work}/ledger/_stream")
    return ledger.output().select(
        "date", (F.col("cents").cast("double") / 100.0).alias("revenue"), F.col("rows").alias("transactions")
    )


def customer_rfm_stream(
    spark: SparkSession,
    landing: str,
    work: str,
    date_from: dt.date = DATE_FROM,
    date_to: dt.date = DATE_TO,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """Run (or resume) the customer ledger; returns first/last date, purchase count and spend."""
    ledger = TransactionLedger(spark, f"{work}/ledger", clean_rule(date_from, date_to), ["customer_id", "date"])
    run_stream(read_landed_stream(spark, landing, files_per_trigger), ledger.writer(), f"{work}/ledger/_stream")
    return ledger.output().groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("rows").cast("long").alias("frequency"),
        (F.sum("cents").cast("double") / 100.0).alias("monetary"),
    )


QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("load_day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bad_revenue", T.LongType()),
        T.StructField("bad_quantity", T.LongType()),
        T.StructField("bad_discount", T.LongType()),
        T.StructField("bad_date", T.LongType()),
        T.StructField("missing_customer", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def quality_counts(stream: DataFrame, date_from: dt.date = DATE_FROM, date_to: dt.date = DATE_TO) -> DataFrame:
    """Rule-breaking rows per load day (a row may count in several columns)."""
    day = F.to_date("loaded_at")
    return stream.groupBy(day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("revenue").isNull() | (F.col("revenue") <= 0)).alias("bad_revenue"),
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
        F.count_if(F.col("discount").isNull() | (F.col("discount") < 0) | (F.col("discount") > 1)).alias("bad_discount"),
        F.count_if(~F.col("date").between(F.lit(date_from), F.lit(date_to))).alias("bad_date"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
        F.count_if(F.datediff(day, F.col("date")) > 2).alias("late_rows"),
    )


def quality_stream(spark: SparkSession, landing: str, work: str, files_per_trigger: int = 1000) -> DataFrame:
    counts = quality_counts(read_landed_stream(spark, landing, files_per_trigger))
    run_stream(counts, publish_snapshots(f"{work}/quality_counts"), f"{work}/_checkpoints/quality_counts", "complete")
    return latest_snapshot(spark, f"{work}/quality_counts", QUALITY_SCHEMA)


# ----------------------------------------------------------------------------- jobs over a table folder


def _source_and_state(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """The purchases files, which the stream reads as they arrive, and the job's lasting work folder."""
    return table_files(data_dir, "purchases"), state_path(spark, job, data_dir)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and transaction counts kept current as purchases stream in."""
    return daily_revenue_stream(spark, *_source_and_state(spark, data_dir, "daily_revenue"))


def streaming_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer first and last purchase dates, purchase count and spend from the stream."""
    return customer_rfm_stream(spark, *_source_and_state(spark, data_dir, "customer_rfm"))


def streaming_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the sales row rules per load day, counted as the stream arrives."""
    return quality_stream(spark, *_source_and_state(spark, data_dir, "quality_counts"))
