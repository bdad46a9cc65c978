"""Near-duplicate groups by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits also agree in most of their eight bytes:
``d`` differing bits touch at most ``d`` bytes, so at least ``8 - d`` bytes
match in place. An inverted index over byte positions brings fingerprints
together; for each pair that meets, the bytes shared in place are tallied.
Pairs below the guaranteed minimum are dropped, and the bits of the others are
compared exactly.

Posting lists for single bytes would each hold a 256th of all fingerprints. The
index therefore posts several positions at once, one fewer than the minimum, so
that lists stay short and no pair that could reach the minimum is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored
from storelens.llm.components import component_roots

SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    A-Z is lower-cased; words are separated by ASCII white space. Every shingle
    counts, repeats included. A text with fewer words is one shingle; a text
    without words (null, empty, blank) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(b" ".join(w), SEED) for w in zip(*(words[i:] for i in range(n)), strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits bigint")


def shared_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The tally of each pair: how many of the eight bytes agree in place."""
    return np.count_nonzero((a ^ b).view(np.uint8).reshape(-1, 8) == 0, axis=1)


def _linked(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs pass the count filter and then the comparison of bits."""
    passed = shared_bytes(a, b) >= 8 - max_bits
    differing = (a ^ b)[passed].view(np.uint64)  # signed values would count the bits of |x|
    passed[passed] = np.bitwise_count(differing) <= max_bits
    return passed


def _tree_links(members: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect ``members`` exactly as all pairs within ``max_bits`` would."""
    links, rest = [], members
    while len(rest) > 1:
        edge, rest = rest[:1], rest[1:]
        while len(edge) and len(rest):
            found = []
            for node in edge:
                near = _linked(rest, node, max_bits)
                if near.any():
                    found.append(rest[near])
                    links.append(np.stack([np.full(len(found[-1]), node), found[-1]], axis=1))
                    rest = rest[~near]
            edge = np.concatenate(found) if found else rest[:0]
    return links


def _bucket_links(keys: np.ndarray, members: np.ndarray, max_bits: int) -> np.ndarray:
    """Links inside each run of equal keys; members ascend within a run.

    Neighbours in a run are compared first, all runs at once. A run whose
    neighbours are all linked is connected; only the others are searched.
    """
    same = keys[1:] == keys[:-1]
    near = same.copy()
    near[same] = _linked(members[1:][same], members[:-1][same], max_bits)
    links = [np.stack([members[:-1][near], members[1:][near]], axis=1)]
    starts = np.flatnonzero(np.r_[True, ~same])
    ends = np.r_[starts[1:], len(keys)]
    torn = np.add.reduceat(np.r_[same & ~near, False], starts) > 0
    for lo, hi in zip(starts[torn], ends[torn], strict=True):
        if hi - lo > 2:
            links += _tree_links(np.unique(members[lo:hi]), max_bits)
    return np.concatenate(links)


def fingerprint_links(distinct_bits: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join the same groups as all pairs within ``max_bits`` bits.

    A posting list holds distinct fingerprints that agree in ``7 - max_bits``
    bytes. It yields at most two links per member, however many pairs are close.
    """
    masks = [
        np.array([255 if p in kept else 0 for p in range(8)], np.uint8).view(np.int64)[0].item()
        for kept in combinations(range(8), max(1, 7 - max_bits))
    ]
    postings = distinct_bits.select(
        F.explode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("key"), "bits"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(upto: int) -> pa.RecordBatch:
            found = _bucket_links(keys[:upto], members[:upto], max_bits) if upto else np.empty((0, 2), np.int64)
            found = np.unique(found, axis=0)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            members = np.concatenate([members, batch.column(1).to_numpy()])
            if len(keys):
                whole = int(np.searchsorted(keys, keys[-1]))  # the last list may go on in the next batch
                yield links(whole)
                keys, members = keys[whole:], members[whole:]
        yield links(len(keys))

    return postings.repartition("key").sortWithinPartitions("key", "bits").mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; a group is everything reachable over links. Returns
    doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of
    the group. Equal fingerprints are linked once, not pair by pair. A repeated
    doc_id keeps its rows; a null doc_id is grouped but names no group unless it
    is alone. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(first.select("bits"), max_bits))
    rooted = first.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(named, "root").select("bits", "component_id"), "groups")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents (three-word shingles, three bits)."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
