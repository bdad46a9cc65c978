"""Replays past demand against a reorder policy, day by day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.inventory import DEMAND_DAYS, inventory_recommendations

SERVICE_TARGET = 95.0
OUTCOME = (
    "product_id string, reorder_point bigint, order_quantity bigint, demand_units bigint, lost_units bigint, "
    "stockout_days int, orders int, closing_stock bigint"
)


def replay(units: np.ndarray, reorder_point: np.ndarray, order_quantity: np.ndarray, lead_days: np.ndarray) -> dict[str, np.ndarray]:
    """Run all products side by side through the days of ``units`` (products x days).

    Stock opens at reorder point plus one order. Each day due orders arrive, demand is
    served as far as stock reaches, and one order is placed when stock and undelivered
    orders together are at most the reorder point. It arrives after at least one day.
    """
    products, days = units.shape
    arriving = np.zeros((products, days), np.int64)
    stock, undelivered = reorder_point + order_quantity, np.zeros(products, np.int64)
    lost, stockouts, orders = (np.zeros(products, np.int64) for _ in range(3))
    for day in range(days):
        stock = stock + arriving[:, day]
        undelivered -= arriving[:, day]
        served = np.minimum(stock, units[:, day])
        stock -= served
        lost += units[:, day] - served
        stockouts += units[:, day] > served
        ordering = (stock + undelivered <= reorder_point) & (order_quantity > 0)
        orders += ordering
        undelivered += np.where(ordering, order_quantity, 0)
        due = day + np.maximum(lead_days, 1)
        in_time = np.flatnonzero(ordering & (due < days))
        arriving[in_time, due[in_time]] += order_quantity[in_time]
    return {"lost_units": lost, "stockout_days": stockouts, "orders": orders, "closing_stock": stock}


def reorder_policy_backtest(clean: DataFrame, products: DataFrame, stock: DataFrame, days: int = DEMAND_DAYS) -> DataFrame:
    """Would each product's reorder point and order size have prevented stock-outs?

    The policy is planned from the ``days`` days up to the day before the replay and then
    meets the demand of the last ``days`` days. Products without a cost or with a missing or
    negative lead time have no policy and are left out. ``clean`` is read several times, so
    pass written rows.
    """
    start = clean.agg(F.date_sub(F.max("date"), days).alias("start"))
    policy = inventory_recommendations(clean, products, stock, days, keep_lead_time=True, latest=start).where(
        "cost is not null and lead_time_days >= 0"
    )
    later = clean.join(F.broadcast(start), F.col("date") > F.col("start"))  # one row
    per_day = later.groupBy("product_id", F.date_diff("date", "start").alias("day")).agg(F.sum("quantity").alias("units"))
    demand = per_day.groupBy("product_id").agg(F.collect_list("day").alias("days"), F.collect_list("units").alias("units"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = np.zeros((len(batch), days), np.int64)
            for row, (on, sold) in enumerate(zip(batch["days"], batch["units"], strict=True)):
                if on is not None:
                    units[row, np.asarray(on) - 1] = sold
            plan = [batch[c].to_numpy(np.int64) for c in ("reorder_point", "order_quantity", "lead_time_days")]
            known = batch[["product_id", "reorder_point", "order_quantity"]]
            yield known.assign(demand_units=units.sum(axis=1), **replay(units, *plan))

    replayed = (
        policy.select(
            "product_id", F.col("reorder_point_calc").alias("reorder_point"), F.col("EOQ").alias("order_quantity"), "lead_time_days"
        )
        .join(demand, "product_id", "left")
        .mapInPandas(run, OUTCOME)
    )
    served = (F.col("demand_units") - F.col("lost_units")) / F.col("demand_units") * 100
    return replayed.withColumn("service_pct", F.when(F.col("demand_units") > 0, served)).withColumn(
        "target_met", F.col("service_pct") >= SERVICE_TARGET
    )
