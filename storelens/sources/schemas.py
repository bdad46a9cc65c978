"""Declared schemas of the raw retail tables.

Reading with a declared schema keeps types stable across deliveries and lets
the reader skip schema inference.  Timestamps are read as session-time
timestamps; sessions built by :func:`storelens.session.build_session` pin
the session time zone to UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

STOCK_LEVELS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("stock_on_hand", T.IntegerType()),
        T.StructField("reorder_point", T.IntegerType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("warehouse_location", T.StringType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("scenario_name", T.StringType()),
        T.StructField("demand_change_pct", T.IntegerType()),
        T.StructField("campaign_impact_pct", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("demand_surge_pct", T.IntegerType()),
        T.StructField("extra_lead_days", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "stock_levels": STOCK_LEVELS,
    "scenarios": SCENARIOS,
}
