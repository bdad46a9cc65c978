"""A reproducible shuffle of all rows into shards, with built-in functions only.

Rows are numbered in the order of their ids. A Feistel network, keyed by a seed,
permutes these numbers, so every row's shard and slot follow from its number
alone, and ``source_row`` tells which row lies in a given slot. Shard sizes
differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored
from storelens.llm.expressions import let

ROUNDS = 4
#: More steps than there are numbers to leave out for up to 4,096 rows. Above that, each
#: step ends outside with a chance below 1/64, so that no row ever needs this many.
WALK_STEPS = 64


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _halves(total: Column) -> tuple[Column, Column]:
    """Two factors near the square root of ``total`` whose product is hardly larger than it."""
    high = F.greatest(F.floor(F.sqrt(total)), F.lit(1)).cast("bigint")
    return high, _div(total + high - 1, high)


def _network(number: Column, total: Column, seed: int, back: bool) -> Column:
    """One pass of the Feistel network over 0 .. high * low - 1, or its inverse.

    A number is a pair (left, right) below (high, low). Each round shifts one half by a
    hash of the other, which the inverse subtracts again in the opposite order.
    """
    high, low = _halves(total)
    sign = -1 if back else 1

    def shifted(half: Column, by: Column, size: Column, turn: Column) -> Column:
        return F.pmod(half + sign * F.pmod(F.xxhash64(F.lit(seed), turn, by), size), size)

    def turned(pair: Column, turn: Column) -> Column:
        left, right = pair["left"], pair["right"]
        if back:
            right = shifted(right, left, low, -turn)
            left = shifted(left, right, high, turn)
        else:
            left = shifted(left, right, high, turn)
            right = shifted(right, left, low, -turn)
        return F.struct(left.alias("left"), right.alias("right"))

    turns = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
    start = F.struct(_div(number, low).alias("left"), (number % low).alias("right"))
    return F.aggregate(turns, start, turned, lambda pair: pair["left"] * low + pair["right"])


def _walked(number: Column, total: Column, seed: int, back: bool) -> Column:
    """Passes of the network until the number lies below ``total`` again (cycle walking)."""
    number, total = number.cast("bigint"), total.cast("bigint")
    end = F.aggregate(
        F.sequence(F.lit(2), F.lit(WALK_STEPS)),
        _network(number, total, seed, back),
        lambda at, _: F.when(at < total, at).otherwise(_network(at, total, seed, back)),
    )
    return let(end, lambda at: F.when(at < total, at).otherwise(F.raise_error(F.lit("the cycle walk did not end"))))


def shuffled_place(row: Column, total: Column, seed: int) -> Column:
    """Where row number ``row`` of ``total`` rows goes: a permutation of 0 .. total - 1."""
    return _walked(row, total, seed, back=False)


def source_row(place: Column, total: Column, seed: int) -> Column:
    """The number of the row that ``shuffled_place`` puts at ``place``."""
    return _walked(place, total, seed, back=True)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their number from 0 in ``order`` (row) and their count (total).

    Rows are sorted in ranges and written once; a range's rows start after those of all
    earlier ranges. Rows that tie are split between ranges too, so none grows too large.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.withColumn("_tie", F.monotonically_increasing_id())
    ranged = spread.repartitionByRange(parts, *order, "_tie").sortWithinPartitions(*order, "_tie")
    at = F.monotonically_increasing_id()  # the range's number above 33 bits for the place in it
    written = stored(ranged.drop("_tie").withColumn("_at", at), "numbered-rows")
    split = {"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))}
    written = written.withColumns(split)
    sizes = written.groupBy("_range").count()  # one row per range
    before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    starts = sizes.select("_range", before.alias("_start"), F.sum("count").over(Window.partitionBy()).alias("total"))
    return written.join(F.broadcast(starts), "_range").select(
        *rows.columns, (F.col("_start") + F.col("_at")).alias("row"), "total"
    )


def sharded(rows: DataFrame, order: list[str], shards: int = 8, seed: int = 1) -> DataFrame:
    """The shard (from 0) and the slot in it (gapless from 0) of every row.

    Returns the columns of ``rows`` with shard, slot and row, the row's number in
    ``order``; existing columns of these names are replaced. ``order`` names the columns
    that identify a row, its id first. Nulls come first. Rows equal in all of them get
    places of their own, but which of them gets which is left open. With fewer rows than
    shards some shards stay empty; an empty table gives an empty result.
    """
    own = rows.drop(*({"shard", "slot", "row", "total"} - set(order)))
    place = shuffled_place(F.col("row"), F.col("total"), seed)
    placed = numbered(own, order).withColumn("_place", place)
    return placed.select(
        *own.columns,
        (F.col("_place") % shards).cast("int").alias("shard"),
        _div(F.col("_place"), F.lit(shards)).alias("slot"),
        "row",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts, with size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = sharded(docs, ["doc_id", "size", "text_crc32"])
    return placed.select(*docs.columns, "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
