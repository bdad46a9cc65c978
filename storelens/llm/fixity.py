"""Fixity audit of archive replicas with Merkle trees.

Each archive file has a tree over its byte offsets. A leaf covers a fixed range
of offsets, an upper node a fixed number of neighbouring nodes, and every digest
depends on the digests below it in offset order. Replicas are compared root by
root; only branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import stored

#: Bytes of offsets under a leaf, and nodes under an upper node, as powers of two.
LEAF_BITS, FAN_BITS = 16, 4


def record_digest(content: Column) -> Column:
    """SHA-256 of a record; a null record differs from an empty one."""
    return F.coalesce(F.sha2(content.cast("binary"), 256), F.lit("missing"))


def record_hashes(records: DataFrame) -> DataFrame:
    """One digest per place (file, offset) of an archive.

    ``records`` has file, offset and content. A place that occurs more than once
    gets one digest that depends on all its records but not on their order, summed
    up from parts of their digests, so no place is gathered in one task.
    """
    digest = record_digest(F.col("content"))
    parts = [F.sum(F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint")).alias(f"part_{i}") for i in range(8)]
    hashed = records.select("file", "offset", digest.alias("digest"))
    placed = hashed.groupBy("file", "offset").agg(F.count("*").alias("records"), F.min("digest").alias("only"), *parts)
    joined = F.sha2(F.concat_ws(",", "records", *[f"part_{i}" for i in range(8)]), 256)
    return placed.select("file", "offset", F.when(F.col("records") == 1, F.col("only")).otherwise(joined).alias("digest"))


def merkle_tree(places: DataFrame, height: int) -> DataFrame:
    """(file, level, node, digest) of all nodes; level 0 holds the leaves, ``height`` the roots.

    A node's children are bounded: ``2 ** LEAF_BITS`` offsets or ``2 ** FAN_BITS`` nodes.
    """

    def parents(below: DataFrame, place: str, bits: int, level: int) -> DataFrame:
        child = F.array_sort(F.collect_list(F.struct(place, "digest")))
        text = F.transform(child, lambda c: F.concat_ws(":", c[place], c["digest"]))
        grouped = below.groupBy("file", F.shiftright(place, bits).alias("node")).agg(F.sha2(F.array_join(text, ","), 256).alias("digest"))
        return stored(grouped.select("file", F.lit(level).alias("level"), "node", "digest"), "merkle-level")

    levels = [parents(places, "offset", LEAF_BITS, 0)]
    for level in range(1, height + 1):
        levels.append(parents(levels[-1], "node", FAN_BITS, level))
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.union(level)
    return tree


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks, with both digests."""
    both = left.select(*keys, F.col("digest").alias("original")).join(
        right.select(*keys, F.col("digest").alias("replica")), keys, "full"
    )
    return both.where(~F.col("original").eqNullSafe(F.col("replica")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``replica`` that differ from ``original``.

    Both have file, offset (bytes from the start of the file) and content (string
    or binary); other columns are ignored. Returns file, offset and fault:
    ``changed``, ``missing`` (only in the original) or ``surplus`` (only in the
    replica). Records without file or offset are compared as the file '' or the
    offset -1. Equal or empty archives give no rows.
    """
    place = {"file": F.coalesce("file", F.lit("")), "offset": F.coalesce(F.col("offset").cast("bigint"), F.lit(-1))}
    sides = [stored(record_hashes(df.select("file", "offset", "content").withColumns(place)), "record-hashes") for df in (original, replica)]
    end = max(df.agg(F.max("offset")).first()[0] or 0 for df in sides)
    height = -(-max(0, end.bit_length() - LEAF_BITS) // FAN_BITS)
    trees = [merkle_tree(df, height) for df in sides]

    wrong = None  # the differing nodes of the level above
    for level in range(height, -1, -1):
        nodes = [tree.where(F.col("level") == level) for tree in trees]
        if wrong is not None:
            parent = F.shiftright("node", FAN_BITS)
            nodes = [_below(df, parent, wrong) for df in nodes]
        wrong = stored(_differing(*nodes, ["file", "node"]).select("file", "node"), "wrong-nodes")
    leaf = F.shiftright("offset", LEAF_BITS)
    fault = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "surplus").otherwise("changed")
    records = _differing(*[_below(df, leaf, wrong) for df in sides], ["file", "offset"])
    return records.select("file", "offset", fault.alias("fault"))


def _below(df: DataFrame, parent: Column, wrong: DataFrame) -> DataFrame:
    """Rows whose parent is one of the differing nodes."""
    up = wrong.select("file", F.col("node").alias("parent"))
    return df.withColumn("parent", parent).join(up, ["file", "parent"], "left_semi").drop("parent")
