"""Inventory planning: demand, economic order quantity, safety stock, reorder
points, stock status, order quantities, and what-if scenarios.

Demand is aggregated per product before any join, so the fact table is reduced
to one row per product first; scenarios are a fixed, small table and are
broadcast to every product row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import canonical_category, canonical_warehouse, money_sum, round_half_even
from storelens.operators.quantiles import exact_quantiles, join_null_safe
from storelens.operators.ranking import global_row_number

ORDER_COST = 500.0
HOLDING_RATE = 0.2
SERVICE_Z = 1.65
DEMAND_DAYS = 365
DEFAULT_LEAD_DAYS = 7

STATUS_CRITICAL = "Critical - Order Now"
STATUS_REORDER = "Reorder Soon"
STATUS_OVER = "Overstocked"
STATUS_HEALTHY = "Healthy"


def demand_stats(clean: DataFrame, days: int = DEMAND_DAYS, latest: DataFrame | None = None) -> DataFrame:
    """Per product over dates >= latest date - days: annual units and the sample std of quantity.

    ``latest``, one row with one date, stands for an earlier latest date; later rows are then ignored.

    Rows are first reduced to (product, day) partial sums (count, sum and sum of squares
    of quantity), so a hot product is combined map-side before the shuffle.
    """
    q = F.col("quantity").cast("double")
    per_day = clean.groupBy("product_id", "date").agg(
        F.count("quantity").alias("_n"), F.sum(q).alias("_s"), F.sum(q * q).alias("_ss")
    )
    ref = per_day.agg(F.max("date").alias("_ref")) if latest is None else latest.toDF("_ref")
    recent = per_day.crossJoin(F.broadcast(ref)).where(F.col("date").between(F.date_sub("_ref", days), F.col("_ref")))
    totals = recent.groupBy("product_id").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.sum("_ss").alias("_ss"))
    var = (F.col("_ss") - F.col("_s") * F.col("_s") / F.col("_n")) / (F.col("_n") - 1)
    std = F.when(F.col("_n") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0))
    return totals.select("product_id", F.col("_s").cast("long").alias("annual_units"), std.alias("demand_std"))


def _null_if_any(value: Column, *inputs: Column) -> Column:
    cond = None
    for c in inputs:
        cond = c.isNull() if cond is None else (cond | c.isNull())
    return F.when(cond, F.lit(None)).otherwise(value)


def plan_columns(
    order_cost: float = ORDER_COST, holding_rate: float = HOLDING_RATE, z: float = SERVICE_Z
) -> list[Column]:
    """EOQ, safety stock, reorder point, days of stock, status and order, from
    annual_units, daily_demand, demand_std, cost, lead_time_days and stock_on_hand."""
    units, daily, std = F.col("annual_units"), F.col("daily_demand"), F.col("demand_std")
    cost, stock = F.col("cost"), F.col("stock_on_hand")
    lead = F.when(F.col("lead_time_days") >= 0, F.col("lead_time_days"))  # a negative lead time is no lead time
    holding = F.when(cost.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(holding_rate) * cost, F.lit(1.0)))
    eoq = round_half_even(F.sqrt(F.lit(2.0 * order_cost) * units / holding)).cast("long")
    safety = round_half_even(F.lit(z) * std * F.sqrt(lead)).cast("long")
    reorder = round_half_even(daily * lead + safety).cast("long")
    days = round_half_even(stock / F.greatest(daily, F.lit(0.01))).cast("long")
    return [eoq.alias("EOQ"), safety.alias("safety_stock"), reorder.alias("reorder_point_calc"), days.alias("days_of_stock")]


def stock_status(stock: Column, safety: Column, reorder: Column, eoq: Column) -> Column:
    """First match: Critical, Reorder Soon, Overstocked, else Healthy; NULL inputs give NULL."""
    chain = (
        F.when(stock <= safety, F.lit(STATUS_CRITICAL))
        .when(stock <= reorder, F.lit(STATUS_REORDER))
        .when(stock > F.lit(1.5) * eoq, F.lit(STATUS_OVER))
        .otherwise(F.lit(STATUS_HEALTHY))
    )
    return _null_if_any(chain, stock, safety, reorder, eoq)


def inventory_recommendations(
    clean: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    days: int = DEMAND_DAYS,
    keep_lead_time: bool = False,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Per product in both the (copy-free) stock snapshot and the product table.

    Products without recent sales get zero demand.  ``keep_lead_time`` carries
    ``lead_time_days`` and ``cost`` along for what-if planning.  ``latest`` plans as of
    an earlier date (see ``demand_stats``).
    """
    demand = demand_stats(clean, days, latest)
    base = (
        stock.select("product_id", "stock_on_hand", "lead_time_days")
        .join(products.select("product_id", "product_name", "category", "cost"), on="product_id", how="inner")
        .join(demand, on="product_id", how="left")
        .withColumn("annual_units", F.coalesce(F.col("annual_units"), F.lit(0)).cast("long"))
        .withColumn("demand_std", F.coalesce(F.col("demand_std"), F.lit(0.0)))
        .withColumn("daily_demand", F.col("annual_units") / F.lit(float(days)))
    )
    planned = base.select("*", *plan_columns())
    status = stock_status(F.col("stock_on_hand"), F.col("safety_stock"), F.col("reorder_point_calc"), F.col("EOQ"))
    order = _null_if_any(
        F.when(F.col("stock_on_hand") <= F.col("reorder_point_calc"), F.col("EOQ")).otherwise(F.lit(0)).cast("long"),
        F.col("stock_on_hand"),
        F.col("reorder_point_calc"),
        F.col("EOQ"),
    )
    out = planned.withColumn("stock_status", status).withColumn("recommended_order", order)
    cols = [
        "product_id",
        "product_name",
        "category",
        "stock_on_hand",
        "daily_demand",
        "reorder_point_calc",
        "safety_stock",
        "EOQ",
        "recommended_order",
        "days_of_stock",
        "stock_status",
    ]
    if keep_lead_time:
        cols += ["lead_time_days", "cost"]
    return out.select(*cols)


def inventory_health(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Products per stock status and the value of recommended orders (order x cost)."""
    costs = products.select("product_id", "cost")
    return (
        recs.select("product_id", "stock_status", "recommended_order")
        .join(costs, on="product_id", how="left")
        .groupBy("stock_status")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(money_sum(F.col("recommended_order") * F.col("cost")), F.lit(0.0)).alias("order_value"),
        )
    )


def reorder_list(recs: DataFrame) -> DataFrame:
    """Products with an order to place, fewest days of stock first (priority 1..).

    Ranked with a window: the list holds products to reorder now, one row each.
    """
    todo = recs.where(F.col("recommended_order") > 0)
    ranked = global_row_number(todo, [F.col("days_of_stock").asc_nulls_last(), F.col("product_id")], "priority")
    return ranked.select(
        F.col("priority").cast("int").alias("priority"),
        "product_id",
        "product_name",
        "category",
        "stock_on_hand",
        "days_of_stock",
        "recommended_order",
        "stock_status",
    )


def inventory_view(recs: DataFrame, category: str = "All") -> DataFrame:
    """The inventory plan of one category, whatever its stock status; 'All' keeps every product.

    Case, outer and repeated inner spaces do not matter; a null category matches none.
    """
    plain = lambda text: F.lower(F.trim(F.regexp_replace(text, " +", " ")))
    shown = recs if category == "All" else recs.where(plain(F.col("category")) == plain(F.lit(category)))
    return shown.select(
        "product_id", "product_name", "category", "stock_on_hand", "daily_demand", "days_of_stock", "safety_stock", "EOQ",
        "recommended_order", "stock_status",
    )


def days_of_stock_by_category(recs: DataFrame, minimum_days: float = 30.0) -> DataFrame:
    """Median days of stock per canonical category, flagged below ``minimum_days``."""
    cats = recs.select(canonical_category("category").alias("category"), "days_of_stock")
    medians = exact_quantiles(cats, "days_of_stock", [0.5], keys=["category"])
    names = cats.select("category").distinct()
    return (
        join_null_safe(names, medians, ["category"], how="left")
        .select("category", F.col("q").alias("median_days"))
        .withColumn("below_minimum", F.col("median_days") < F.lit(minimum_days))
    )


def reorder_value_by_warehouse(recs: DataFrame, stock: DataFrame, products: DataFrame) -> DataFrame:
    """Products, products to reorder and order value per canonical warehouse location."""
    return (
        recs.select("product_id", "recommended_order")
        .join(stock.select("product_id", "warehouse_location"), on="product_id", how="left")
        .join(products.select("product_id", "cost"), on="product_id", how="left")
        .groupBy(canonical_warehouse("warehouse_location").alias("warehouse"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("recommended_order") > 0).alias("reorder_products"),
            money_sum(F.col("recommended_order") * F.col("cost")).alias("order_value"),
        )
    )


def inventory_what_if(
    recs: DataFrame, scenarios: DataFrame, default_lead: int = DEFAULT_LEAD_DAYS, keep: Sequence[str] = ()
) -> DataFrame:
    """Every (scenario, product): demand scaled by the surge, lead time extended.

    ``recs`` must carry ``lead_time_days`` (see ``keep_lead_time``); NULL lead times
    fall back to ``default_lead`` days.  Safety stock is not recomputed.  ``keep`` names
    columns of ``recs`` to carry along.
    """
    plans = scenarios.select("scenario_id", "demand_surge_pct", "extra_lead_days")
    lead = F.coalesce(F.col("lead_time_days"), F.lit(default_lead))
    adj = F.col("daily_demand") * (F.lit(1.0) + F.col("demand_surge_pct") / F.lit(100.0))
    rows = recs.crossJoin(F.broadcast(plans)).withColumn("adj_daily_demand", adj)
    rop = round_half_even(F.col("adj_daily_demand") * (lead + F.col("extra_lead_days")) + F.col("safety_stock")).cast("long")
    days = round_half_even(F.col("stock_on_hand") / F.greatest(F.col("adj_daily_demand"), F.lit(0.01))).cast("long")
    out = rows.withColumn("adj_reorder_point", rop).withColumn("adj_days_of_stock", days)
    status = _null_if_any(
        F.when(F.col("stock_on_hand") <= F.col("adj_reorder_point"), F.lit("NOW Critical")).otherwise(F.lit("Still OK")),
        F.col("stock_on_hand"),
        F.col("adj_reorder_point"),
    )
    return out.select(
        "scenario_id",
        "product_id",
        *keep,
        "adj_daily_demand",
        "adj_days_of_stock",
        "adj_reorder_point",
        status.alias("adj_status"),
    )


def inventory_what_if_summary(what_if: DataFrame) -> DataFrame:
    """Per scenario: products now at risk and median adjusted days of stock."""
    counts = what_if.groupBy("scenario_id").agg(
        F.count_if(F.col("adj_status") == "NOW Critical").alias("at_risk"), F.count(F.lit(1)).alias("products")
    )
    med = exact_quantiles(what_if, "adj_days_of_stock", [0.5], keys=["scenario_id"]).select(
        "scenario_id", F.col("q").alias("median_days_of_stock")
    )
    return counts.join(med, on="scenario_id", how="left")


def lowest_days_of_stock(what_if: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` products with the fewest adjusted days of stock per scenario, at ``position`` 1..k.

    A top-k filter on ``row_number`` lets Spark keep only k rows per scenario in each
    map task before the shuffle.  Unknown days come last, ties go to the smaller product_id.
    """
    w = Window.partitionBy("scenario_id").orderBy(F.col("adj_days_of_stock").asc_nulls_last(), "product_id")
    ranked = what_if.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("scenario_id", "position", *[c for c in what_if.columns if c != "scenario_id"])
