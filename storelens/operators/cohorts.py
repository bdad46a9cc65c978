"""Customers over time: retention of monthly cohorts, and revenue by the tier held at the sale.

Sales are first reduced to one row per customer and month (or day), so a customer with
very many sales is no heavier in the later steps than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import canonical_tier


def _cents() -> Column:
    """Exact revenue sum in whole cents."""
    return F.sum(F.round(F.col("revenue") * 100).cast("long")).alias("cents")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers and revenue of every monthly cohort, for each month up to the latest sale.

    A cohort is the month of a customer's first clean sale.  Sales without a customer only
    tell how far the months run.  Months without purchases show zero.
    """
    monthly = clean.groupBy("customer_id", F.trunc("date", "month").alias("month")).agg(_cents())
    own = Window.partitionBy("customer_id")
    joined = F.when(F.col("customer_id").isNotNull(), F.min("month").over(own)).alias("cohort_month")
    per_month = monthly.select(joined, "month", "cents").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("cents").alias("cents")
    )
    # From here on there is at most a row per cohort and month.
    cohorts = per_month.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "cents")))).alias("seen"),
        F.max("month").alias("latest"),
    )
    spans = cohorts.withColumn("latest", F.max("latest").over(Window.partitionBy())).where("cohort_month is not null")
    months = F.sequence("cohort_month", "latest", F.expr("interval 1 month"))
    rows = spans.select("cohort_month", "seen", F.posexplode(months).alias("months_since", "month"))
    size = F.col("seen")[F.col("cohort_month")]["active"]
    then = F.try_element_at("seen", F.col("month"))
    active = F.coalesce(then["active"], F.lit(0).cast("long"))
    return rows.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        active.alias("active"),
        (active / size * 100).alias("retention_pct"),
        (F.coalesce(then["cents"], F.lit(0)) / 100.0).alias("revenue"),
    )


def tier_periods(shoppers: DataFrame) -> DataFrame:
    """``customer_id, tier, since, until``: the days on which each customer record was in force.

    Of several versions on one day the latest counts; ``until`` is the day of the next
    version, null for the current one.
    """
    day = F.to_date("updated_at").alias("since")
    daily = shoppers.where("customer_id is not null").groupBy("customer_id", day).agg(
        F.max_by(F.struct(canonical_tier("loyalty_tier").alias("tier")), "updated_at")["tier"].alias("tier")
    )
    following = F.lead("since").over(Window.partitionBy("customer_id").orderBy("since"))
    return daily.withColumn("until", following)


def revenue_by_tier_at_sale(clean: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue, sales and customers per month and loyalty tier held on the day of the sale.

    Sales before a customer's first record, or without a known customer, count as 'Unknown'.
    """
    daily = clean.groupBy("customer_id", "date").agg(_cents(), F.count(F.lit(1)).alias("sales"))
    periods = tier_periods(shoppers).withColumnRenamed("customer_id", "holder")
    in_force = (
        (F.col("customer_id") == F.col("holder"))
        & (F.col("date") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    )
    return (
        daily.join(periods, in_force, "left")
        .groupBy(
            F.trunc("date", "month").alias("month_start"),
            F.coalesce("tier", F.lit("Unknown")).alias("loyalty_tier"),
            "customer_id",
        )
        .agg(F.sum("cents").alias("cents"), F.sum("sales").alias("sales"))
        .groupBy("month_start", "loyalty_tier")
        .agg(
            (F.sum("cents") / 100.0).alias("revenue"),
            F.sum("sales").alias("transactions"),
            F.count("customer_id").alias("customers"),
        )
    )
