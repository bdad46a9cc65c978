"""Stateful de-duplication of a purchase stream, per transaction_id, as a
vectorised merge in each micro-batch.

State is a table with one row per transaction: its current version (latest
``loaded_at``), the contribution that version makes (date, customer, cents)
and whether it counts.  Each micro-batch (``foreachBatch``):

1. keeps the latest version per transaction inside the batch;
2. joins it to the state on transaction_id; a version newer than the stored one
   retracts the stored contribution (if it counted) and adds its own (if it
   counts); exact copies and older versions change nothing;
3. rewrites the buckets that the changed transactions and totals fall into, and
   adds one record for both.

A replayed batch changes nothing, and what a stopped one left behind is never read,
so restarts neither lose nor double count.  Revenue travels as integer cents: sums are
exact whatever the batch boundaries.  All of it runs as Spark joins and aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.cleaning import latest_per_key
from storelens.sources.buckets import BucketStore, Keyed, apply_loads

STATE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("cents", T.LongType()),
        T.StructField("counted", T.BooleanType()),
    ]
)


def revenue_positive() -> Column:
    """Daily-revenue rule: revenue > 0 and quantity > 0 (NULL fails), any date."""
    return F.coalesce((F.col("revenue") > 0) & (F.col("quantity") > 0), F.lit(False))


def clean_rule(date_from: dt.date, date_to: dt.date, need_customer: bool = True) -> Column:
    """Clean-row rule: revenue > 0, quantity > 0, date in range (and a customer id)."""
    rule = revenue_positive() & F.coalesce(F.col("date").between(F.lit(date_from), F.lit(date_to)), F.lit(False))
    return rule & F.col("customer_id").isNotNull() if need_customer else rule


class TransactionLedger:
    """Current version per transaction plus an aggregate of the counted contributions.

    ``keys`` are the aggregate's grouping columns among (customer_id, date); the
    aggregate holds ``cents`` and ``rows`` per key.
    """

    def __init__(self, spark: SparkSession, root: str, rule: Column, keys: Sequence[str]):
        self.spark = spark
        self.root = root
        self.rule = rule
        self.keys = list(keys)
        fields = {f.name: f for f in STATE_SCHEMA.fields}
        totals = [fields[k] for k in self.keys] + [T.StructField(n, T.LongType()) for n in ("cents", "rows")]
        self.tables = {
            "state": Keyed(STATE_SCHEMA, "transaction_id"),
            # Totals per day are few: one bucket holds them all.
            "output": Keyed(T.StructType(totals), self.keys[0], 1 if self.keys == ["date"] else 16),
        }

    def store(self) -> BucketStore:
        return BucketStore(self.spark, self.root, self.tables)

    def output(self) -> DataFrame:
        return self.store().rows("output")

    def _change(self, store: BucketStore, batch: DataFrame) -> None:
        incoming = latest_per_key(
            batch.select(
                "transaction_id",
                "loaded_at",
                "customer_id",
                "date",
                F.round(F.col("revenue") * 100).cast("long").alias("cents"),
                self.rule.alias("counted"),
            ),
            "transaction_id",
            "loaded_at",
        )
        buckets = store.touched("state", incoming)
        old = store.rows("state", buckets)
        joined = incoming.alias("n").join(old.alias("o"), on="transaction_id", how="left")
        # As in latest_per_key, a row without a load time is older than any other.
        dated = F.col("o.loaded_at").isNull() & F.col("n.loaded_at").isNotNull()
        newer = F.col("o.counted").isNull() | dated | (F.col("n.loaded_at") > F.col("o.loaded_at"))
        changed = joined.where(newer).persist()
        try:
            retract = changed.where(F.col("o.counted")).select(
                *[F.col(f"o.{k}").alias(k) for k in self.keys],
                (-F.col("o.cents")).alias("cents"),
                F.lit(-1).cast("long").alias("rows"),
            )
            add = changed.where(F.col("n.counted")).select(
                *[F.col(f"n.{k}").alias(k) for k in self.keys],
                F.col("n.cents").alias("cents"),
                F.lit(1).cast("long").alias("rows"),
            )
            fresh = changed.select("transaction_id", *[F.col(f"n.{c}").alias(c) for c in STATE_SCHEMA.names[1:]])
            kept = old.join(fresh.select("transaction_id"), on="transaction_id", how="left_anti")
            moves = retract.unionByName(add)
            totals = store.touched("output", moves)
            summed = (
                store.rows("output", totals)
                .unionByName(moves)
                .groupBy(*self.keys)
                .agg(F.sum("cents").alias("cents"), F.sum("rows").cast("long").alias("rows"))
                .where(F.col("rows") != 0)
            )
            store.replace("output", summed, totals)
            store.replace("state", kept.unionByName(fresh), buckets)
        finally:
            changed.unpersist()

    def writer(self) -> Callable[[DataFrame, int], None]:
        """Merges micro-batches, each once however often it is replayed."""
        return apply_loads(self.store, self._change)
