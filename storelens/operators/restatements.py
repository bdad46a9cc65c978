"""How reported revenue changes as late and corrected sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.cleaning import row_rules
from storelens.session import cut_lineage


def revenue_restatements(purchases: DataFrame) -> DataFrame:
    """Revenue and transactions of every sale month as known at each later month end.

    A row counts from the month it was loaded in until the month its successor of
    the same transaction was. Each row thus adds two changes, one up and one down,
    and running sums over the changes per month give all reports at once. Re-sent
    copies start and end in the same month and cancel out.
    """
    successor = F.lead("loaded_at").over(Window.partitionBy("transaction_id").orderBy("loaded_at"))
    month = lambda c: F.trunc(c, "month")
    versions = purchases.where(F.col("loaded_at").isNotNull()).select(
        month("date").alias("sale_month"),
        "date",
        F.round(F.col("revenue") * 100).cast("bigint").alias("cents"),
        row_rules().alias("valid"),
        month("loaded_at").alias("since"),
        month(successor).alias("until"),
    )
    lasting = versions.where("valid and (until is null or since < until)")
    change = lambda at, sign: F.struct(
        F.greatest(at, "sale_month").alias("report_month"), (sign * F.col("cents")).alias("cents"), F.lit(sign).alias("n")
    )
    ups_and_downs = F.when(F.col("until").isNull(), F.array(change("since", 1))).otherwise(
        F.array(change("since", 1), change("until", -1))
    )
    # One row per pair of months, however many sales there are.
    changes = cut_lineage(
        lasting.select("sale_month", F.when(F.col("until").isNull(), F.col("date")).alias("date"), F.explode(ups_and_downs).alias("c"))
        .groupBy("sale_month", "c.report_month")
        .agg(F.sum("c.cents").alias("cents"), F.sum("c.n").alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    )
    span = changes.agg(month(F.min("first")).alias("first"), month(F.max("last")).alias("last")).where("first is not null")
    newest = purchases.agg(month(F.max("loaded_at")).alias("newest"))
    every_month = lambda start, end: F.explode(F.expr(f"sequence({start}, {end}, interval 1 month)"))
    reports = (
        span.crossJoin(newest)  # one row each
        .select("newest", every_month("first", "last").alias("sale_month"))
        .where("sale_month <= newest")
        .select("sale_month", every_month("sale_month", "newest").alias("report_month"))
    )
    so_far = Window.partitionBy("sale_month").orderBy("report_month")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    known = reports.join(changes, ["sale_month", "report_month"], "left").select(
        "sale_month", "report_month", (total("cents") / 100.0).alias("revenue"), total("n").alias("transactions")
    )
    final = F.last("revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.select(
        "sale_month",
        F.last_day("report_month").alias("report_date"),
        "revenue",
        "transactions",
        F.when(final != 0, F.col("revenue") / final * 100).alias("final_pct"),
    )
