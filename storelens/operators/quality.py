"""Data-quality checks on the raw tables, as delivered (no de-duplication).

One fused aggregate per table computes every rule; distinct ids are counted in a
scan of the id column alone; reference checks pre-aggregate purchase rows per id before the
anti-join, so a hot customer id is collapsed map-side instead of landing in
one join task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import category_key, money_sum
from storelens.operators.cleaning import DATE_FROM, DATE_TO

CHECK_ORDER = [
    "sales_complete",
    "customers_complete",
    "products_complete",
    "inventory_complete",
    "sales_revenue_positive",
    "sales_quantity_positive",
    "sales_unit_price_positive",
    "sales_discount_in_range",
    "sales_date_in_range",
    "customers_age_in_range",
    "products_price_above_cost",
    "inventory_stock_non_negative",
    "inventory_lead_time_positive",
    "sales_transaction_id_unique",
    "customers_id_unique",
    "sales_customer_known",
    "sales_product_known",
]


def null_cells(df: DataFrame):
    """Number of NULL cells over all columns of ``df`` (an aggregate expression)."""
    return reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])


def _rule(name: str, violations, nulls, lo, hi) -> dict:
    return {"check": name, "violations": violations, "nulls": nulls, "min": lo, "max": hi}


def _check_struct(c: dict):
    return F.struct(
        F.lit(c["check"]).alias("check"),
        c["violations"].cast("long").alias("violations"),
        c["nulls"].cast("long").alias("nulls"),
        c["min"].cast("string").alias("min"),
        c["max"].cast("string").alias("max"),
    )


def _orphan_rows(purchases: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Purchase rows whose ``key`` is NULL or absent from ``dim`` (one-row count)."""
    per_id = purchases.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    ids = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return per_id.join(ids, on=key, how="left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("v"))


def _distinct_ids(df: DataFrame, key: str, name: str) -> DataFrame:
    """The number of distinct ids, apart from other checks, which would be kept in memory once per id."""
    return df.select(key).distinct().agg(F.count(key).alias(name))


def validate(
    purchases: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    stock_levels: DataFrame,
    date_from: dt.date = DATE_FROM,
    date_to: dt.date = DATE_TO,
) -> DataFrame:
    """The seventeen checks: ``check, status, violations, detail``.

    Rule checks count non-NULL rows breaking the rule; any NULL in a tested column also
    fails the check.  Every check is critical, so a failure is FAIL (never WARN).
    """
    p = purchases.agg(
        null_cells(purchases).alias("cells"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
        *[
            expr
            for c in ["revenue", "quantity", "unit_price"]
            for expr in (
                F.count_if(F.col(c) <= 0).alias(f"{c}_bad"),
                F.count_if(F.col(c).isNull()).alias(f"{c}_null"),
                F.min(c).alias(f"{c}_min"),
                F.max(c).alias(f"{c}_max"),
            )
        ],
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).alias("discount_bad"),
        F.count_if(F.col("discount").isNull()).alias("discount_null"),
        F.min("discount").alias("discount_min"),
        F.max("discount").alias("discount_max"),
        F.count_if(~F.col("date").between(F.lit(date_from), F.lit(date_to))).alias("date_bad"),
        F.count_if(F.col("date").isNull()).alias("date_null"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
    )
    s = shoppers.agg(
        null_cells(shoppers).alias("s_cells"),
        F.count(F.lit(1)).alias("s_rows"),
        F.count_if((F.col("age") < 18) | (F.col("age") > 100)).alias("age_bad"),
        F.count_if(F.col("age").isNull()).alias("age_null"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
    )
    pr = products.agg(
        null_cells(products).alias("p_cells"),
        F.count_if(F.col("price") <= F.col("cost")).alias("margin_bad"),
        F.count_if(F.col("price").isNull() | F.col("cost").isNull()).alias("margin_null"),
        F.min(F.col("price") - F.col("cost")).alias("margin_min"),
        F.max(F.col("price") - F.col("cost")).alias("margin_max"),
    )
    st = stock_levels.agg(
        null_cells(stock_levels).alias("i_cells"),
        F.count_if(F.col("stock_on_hand") < 0).alias("stock_bad"),
        F.count_if(F.col("stock_on_hand").isNull()).alias("stock_null"),
        F.min("stock_on_hand").alias("stock_min"),
        F.max("stock_on_hand").alias("stock_max"),
        F.count_if(F.col("lead_time_days") <= 0).alias("lead_bad"),
        F.count_if(F.col("lead_time_days").isNull()).alias("lead_null"),
        F.min("lead_time_days").alias("lead_min"),
        F.max("lead_time_days").alias("lead_max"),
    )
    oc = _orphan_rows(purchases, shoppers, "customer_id").select(F.col("v").alias("orphan_customers"))
    op = _orphan_rows(purchases, products, "product_id").select(F.col("v").alias("orphan_products"))
    ids = _distinct_ids(purchases, "transaction_id", "ids").crossJoin(_distinct_ids(shoppers, "customer_id", "s_ids"))
    one = p.crossJoin(ids).crossJoin(s).crossJoin(pr).crossJoin(st).crossJoin(oc).crossJoin(op)

    zero = F.lit(0)
    none = F.lit(None)
    c = F.col
    checks = [
        _rule("sales_complete", c("cells"), zero, none, none),
        _rule("customers_complete", c("s_cells"), zero, none, none),
        _rule("products_complete", c("p_cells"), zero, none, none),
        _rule("inventory_complete", c("i_cells"), zero, none, none),
        _rule("sales_revenue_positive", c("revenue_bad"), c("revenue_null"), c("revenue_min"), c("revenue_max")),
        _rule("sales_quantity_positive", c("quantity_bad"), c("quantity_null"), c("quantity_min"), c("quantity_max")),
        _rule(
            "sales_unit_price_positive", c("unit_price_bad"), c("unit_price_null"), c("unit_price_min"), c("unit_price_max")
        ),
        _rule("sales_discount_in_range", c("discount_bad"), c("discount_null"), c("discount_min"), c("discount_max")),
        _rule("sales_date_in_range", c("date_bad"), c("date_null"), c("date_min"), c("date_max")),
        _rule("customers_age_in_range", c("age_bad"), c("age_null"), c("age_min"), c("age_max")),
        _rule("products_price_above_cost", c("margin_bad"), c("margin_null"), c("margin_min"), c("margin_max")),
        _rule("inventory_stock_non_negative", c("stock_bad"), c("stock_null"), c("stock_min"), c("stock_max")),
        _rule("inventory_lead_time_positive", c("lead_bad"), c("lead_null"), c("lead_min"), c("lead_max")),
        _rule("sales_transaction_id_unique", c("rows") - c("ids"), zero, none, none),
        _rule("customers_id_unique", c("s_rows") - c("s_ids"), zero, none, none),
        _rule("sales_customer_known", c("orphan_customers"), zero, none, none),
        _rule("sales_product_known", c("orphan_products"), zero, none, none),
    ]
    rows = one.select(F.inline(F.array(*[_check_struct(x) for x in checks])))
    passed = (F.col("violations") == 0) & (F.col("nulls") == 0)
    detail = F.concat_ws(
        "; ",
        F.concat(F.lit("violations="), F.col("violations").cast("string")),
        F.when(F.col("nulls") > 0, F.concat(F.lit("nulls="), F.col("nulls").cast("string"))),
    )
    return rows.select(
        "check",
        F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.col("violations"),
        detail.alias("detail"),
    )


def validation_summary(results: DataFrame) -> DataFrame:
    """Checks run, passed, failed and warned; ready when none failed."""
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(F.col("status") == "WARN").alias("warned"),
    ).withColumn("ready", F.col("failed") == 0)


def dataset_profile(purchases: DataFrame, shoppers: DataFrame, products: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Rows, NULL cells, purchase date span and distinct categories per raw table."""

    def base(df: DataFrame, name: str, extra: list) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            null_cells(df).cast("long").alias("missing_cells"),
            *extra,
        )

    null_date = F.lit(None).cast("date")
    null_long = F.lit(None).cast("long")
    parts = [
        base(
            purchases,
            "purchases",
            [F.min("date").alias("min_date"), F.max("date").alias("max_date"), null_long.alias("distinct_categories")],
        ),
        base(shoppers, "shoppers", [null_date.alias("min_date"), null_date.alias("max_date"), null_long.alias("distinct_categories")]),
        base(
            products,
            "products",
            [
                null_date.alias("min_date"),
                null_date.alias("max_date"),
                F.count_distinct(category_key("category")).alias("distinct_categories"),
            ],
        ),
        base(
            stock_levels,
            "stock_levels",
            [null_date.alias("min_date"), null_date.alias("max_date"), null_long.alias("distinct_categories")],
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_transactions(purchases: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: rows, versions, identical copies or not."""
    everything = F.struct(*[F.col(c) for c in purchases.columns])
    return (
        purchases.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("loaded_at").alias("versions"),
            F.min(everything).eqNullSafe(F.max(everything)).alias("identical"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("rows") > 1)
        .select(
            "transaction_id",
            "rows",
            "versions",
            "identical",
            "first_loaded",
            "last_loaded",
        )
    )


def orphan_sales(clean: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean sales whose customer or product id is NULL or unknown, per kind and id.

    Rows are aggregated per id before the anti-join, so a hot id is one row by then.
    """

    def side(kind: str, key: str, dim: DataFrame) -> DataFrame:
        per_id = clean.groupBy(key).agg(
            F.count(F.lit(1)).alias("rows"),
            money_sum("revenue").alias("revenue"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        ids = dim.select(key).where(F.col(key).isNotNull()).distinct()
        return per_id.join(ids, on=key, how="left_anti").select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("missing_id"),
            "rows",
            "revenue",
            "first_date",
            "last_date",
        )

    return side("customer", "customer_id", shoppers).unionByName(side("product", "product_id", products))
