"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.session import fresh_work_path

#: White space that separates words: space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later passes then reuse the written rows, also after executors are lost.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
