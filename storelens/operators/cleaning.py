"""From raw deliveries to current and clean rows.

* current purchases: exact re-sent copies dropped and, per transaction_id, only
  the row with the latest ``loaded_at`` kept (corrections replace originals);
* clean rows: current rows with revenue > 0, quantity > 0 and a date inside the
  trading window (NULLs fail every rule);
* cleaned sales: clean rows with ``unit_price`` capped at its 0.995 quantile.

The row rules run after de-duplication on purpose: a transaction whose current
row fails is dropped even when an older version passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import clamp_upper
from storelens.operators.quantiles import exact_quantiles

DATE_FROM = dt.date(2020, 1, 1)
DATE_TO = dt.date(2025, 12, 31)
PRICE_CAP_QUANTILE = 0.995


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows equal in key and order column are copies, so which of them survives does not
    matter.  One shuffle on the key; NULL keys form their own group.

    Rows are sorted only after that shuffle: most keys come once, so looking for the latest
    rows of each input file as well would sort, and often spill, the whole table for nothing.
    Spark does so for ranks, hence the row without a predecessor is taken.  Ids often begin
    alike; their hashes tell them apart faster.
    """
    newest_first = Window.partitionBy("_hash", key).orderBy(F.col(order_col).desc())
    grouped = df.repartition(key).withColumn("_hash", F.xxhash64(key))
    newer = F.lag(F.lit(1)).over(newest_first)
    return grouped.withColumn("_newer", newer).where(F.col("_newer").isNull()).drop("_hash", "_newer")


def current_purchases(purchases: DataFrame) -> DataFrame:
    """Copies dropped; per transaction_id only the latest loaded_at row."""
    return latest_per_key(purchases, "transaction_id", "loaded_at")


def row_rules(date_from: dt.date = DATE_FROM, date_to: dt.date = DATE_TO):
    """The sales row rule: revenue > 0, quantity > 0, date in range; NULL fails."""
    return F.coalesce(
        (F.col("revenue") > 0)
        & (F.col("quantity") > 0)
        & F.col("date").between(F.lit(date_from), F.lit(date_to)),
        F.lit(False),
    )


def clean_rows(purchases: DataFrame, date_from: dt.date = DATE_FROM, date_to: dt.date = DATE_TO) -> DataFrame:
    """Current purchases that pass the row rule."""
    return current_purchases(purchases).where(row_rules(date_from, date_to))


def cap_column(df: DataFrame, column: str, quantile: float = PRICE_CAP_QUANTILE) -> DataFrame:
    """Cap ``column`` at its exact quantile over ``df`` (winsorise the top tail)."""
    cap = exact_quantiles(df, column, [quantile]).select(F.col("q").alias("_cap"))
    capped = df.crossJoin(F.broadcast(cap))
    return capped.withColumn(column, clamp_upper(column, F.col("_cap"))).drop("_cap")


def clean_sales(
    purchases: DataFrame,
    date_from: dt.date = DATE_FROM,
    date_to: dt.date = DATE_TO,
    price_cap_quantile: float = PRICE_CAP_QUANTILE,
) -> DataFrame:
    """The cleaned sales table: one row per transaction, valid rows only, unit price capped.

    Revenue is not recomputed after capping.
    """
    rows = clean_rows(purchases, date_from, date_to)
    return cap_column(rows, "unit_price", price_cap_quantile).select(*purchases.columns)


def cleaning_report(purchases: DataFrame, date_from: dt.date = DATE_FROM, date_to: dt.date = DATE_TO) -> DataFrame:
    """One row: raw rows, current rows, clean rows and rows removed by de-duplication and rules."""
    raw = purchases.agg(F.count(F.lit(1)).alias("raw_rows"))
    cur = current_purchases(purchases).agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(row_rules(date_from, date_to)).alias("clean_rows"),
    )
    return raw.crossJoin(cur).select(
        "raw_rows",
        "current_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("rows_removed"),
    )


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """The current customer dimension: latest updated_at version per customer_id."""
    return latest_per_key(shoppers.where(F.col("customer_id").isNotNull()), "customer_id", "updated_at")


def current_stock(stock_levels: DataFrame) -> DataFrame:
    """Stock snapshot without copies (rows equal in product_id are equal in every column)."""
    return stock_levels.dropDuplicates(["product_id"])
