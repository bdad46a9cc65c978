"""Readers and sinks for the retail tables.

A table folder holds one dataset per table name (``purchases``, ``shoppers``,
``products``, ``stock_levels``, ``scenarios``), as Parquet by default or CSV
with a header.  Reads always use the declared schema, so column pruning and
predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = ".parquet" if fmt == "parquet" else f".{fmt}"
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row; dates in ISO form are parsed by the declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def checked_csv(spark: SparkSession, path: str, schema: T.StructType, id_column: str) -> DataFrame:
    """Every line of a CSV delivery: 'accepted' with its values, or 'quarantined' with its raw text.

    A line is quarantined if it has too few or too many values or one that does not fit
    its column's type; then only ``id_column``, its first value, is filled. Values are taken
    as they are: outer spaces stay, and an empty text in quotes is not a null. Files start
    with a header; no value holds a line break.  Write the result before filtering it, so
    that every line is parsed as a whole.
    """
    lines = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("raw_line", T.StringType())]))
        .options(header=True, mode="PERMISSIVE", columnNameOfCorruptRecord="raw_line", escape='"')
        .options(dateFormat="yyyy-MM-dd", timestampFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    good = F.col("raw_line").isNull()
    values = [F.when(good, F.col(f.name)).alias(f.name) for f in schema.fields if f.name != id_column]
    first = F.when(good, F.col(id_column)).otherwise(F.regexp_extract("raw_line", '^"?([^",]*)', 1)).alias(id_column)
    return lines.select(F.when(good, "accepted").otherwise("quarantined").alias("status"), first, *values, "raw_line")


def read_optional(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table that may not exist yet: a missing path gives an empty frame.

    Only a missing path is forgiven; corrupt files and schema mismatches still raise.
    """
    try:
        return spark.read.schema(schema).format(fmt).option("header", True).load(path)
    except Exception as exc:  # the JVM error class is the only reliable signal
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``; a rerun after a failure replaces partial output."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass(frozen=True)
class RetailTables:
    """The raw inputs of one run, read lazily."""

    purchases: DataFrame
    shoppers: DataFrame
    products: DataFrame
    stock_levels: DataFrame
    scenarios: DataFrame


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RetailTables:
    return RetailTables(
        purchases=read_table(spark, data_dir, "purchases", fmt),
        shoppers=read_table(spark, data_dir, "shoppers", fmt),
        products=read_table(spark, data_dir, "products", fmt),
        stock_levels=read_table(spark, data_dir, "stock_levels", fmt),
        scenarios=read_table(spark, data_dir, "scenarios", fmt),
    )
