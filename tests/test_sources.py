"""Readers and sinks: CSV with declared schemas, optional tables, write round trips (rows made up here)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from storelens.sources import PRODUCTS, PURCHASES, read_optional, read_table, write_table


def test_csv_table_reads_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "purchases.csv"), "w") as fh:
        fh.write("transaction_id,customer_id,product_id,date,quantity,unit_price,discount,revenue,channel,loaded_at\n")
        fh.write("TX1,CU1,PR1,2024-05-01,2,10.5,0.1,18.9, online ,2024-05-02 01:00:00\n")
        fh.write("TX2,,PR2,2024-05-03,-1,4.0,,-4.0,,2024-05-04 02:30:00\n")
    df = read_table(spark, folder, "purchases", fmt="csv")
    assert df.schema == PURCHASES
    rows = sorted(df.collect(), key=lambda r: r["transaction_id"])
    assert rows[0]["date"] == dt.date(2024, 5, 1) and rows[0]["quantity"] == 2 and rows[0]["channel"] == " online "
    assert rows[1]["customer_id"] is None and rows[1]["discount"] is None and rows[1]["quantity"] == -1


def test_missing_optional_table_is_empty(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="none-"), "products.parquet")
    df = read_optional(spark, missing, PRODUCTS)
    assert df.count() == 0 and df.schema == PRODUCTS


def test_write_and_read_back(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "products")
    products = read_table(spark, sf0001, "products")
    write_table(products, out)
    again = spark.read.schema(PRODUCTS).parquet(out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, products.collect()))
    csv_out = out + "_csv"
    write_table(products, csv_out, fmt="csv")
    assert spark.read.option("header", True).csv(csv_out).count() == products.count()
