"""The log that makes repeated jobs restartable.

A job writes each result to new folders and then adds one small record that names them.
Readers only follow records, so what a stopped attempt left behind is never seen, and the
next run continues after the newest record.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

RECORD = "version long, folders map<string, string>"


class CommitLog:
    """Records ``version, folders`` of the job that works under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def records(self) -> DataFrame:
        try:
            return self.spark.read.schema(RECORD).parquet(f"{self.path}/_commits")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RECORD)

    def latest(self) -> Row | None:
        """The newest record."""
        return self.records().orderBy(F.desc("version")).first()

    def add(self, version: int, folders: dict[str, str]) -> None:
        record = self.spark.createDataFrame([(version, folders)], RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")
