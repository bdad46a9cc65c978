"""Packs documents into fixed-length training sequences beside related ones.

Landmarks, documents drawn from the whole corpus, bring related documents together:
each document goes to the landmark with the best BM25 score for its terms, and
neighbouring landmarks share a shard. A shard is indexed by an inverted BM25 index
over its token ids; term weights use document frequencies of the whole corpus. A
seed document asks the index for its nearest unused neighbours, which fill its
window in order. The neighbour that overflows is cut, and its rest seeds the
next window, so windows are full without padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored
from storelens.llm.tokens import encoder

#: BM25's usual constants: saturation of repeated terms and weight of the length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Landmarks for each shard, so that the documents of one landmark mostly fit a shard.
LANDMARKS = 8
#: The largest share of landmarks that a term may occur in to tell them apart.
TELLING = 0.1
ENOUGH_TERMS = 8
#: No more landmarks than this, so that they fit the driver and every task whatever the
#: corpus holds. In a larger corpus the documents of one landmark fill several shards.
MOST_LANDMARKS = 4096


class Landmarks:
    """Finds the landmark most related to a document, in two steps.

    About the square root of all landmarks head a branch each. A document is scored
    against the heads, then against the landmarks of the best head's branch. Only its
    telling terms count, those found in few landmarks: the others weigh little, but
    would lead to almost every landmark. A document with few of them counts all terms.
    """

    def __init__(self, documents: list[np.ndarray], telling: float = TELLING):
        seen = np.bincount(np.concatenate([np.unique(d) for d in documents])) if documents else np.zeros(1)
        self.telling = np.append((seen > 0) & (seen <= max(1, telling * len(documents))), False)
        terms = self._terms(documents)
        self.weights = np.log(1 + (len(terms) - seen + 0.5) / (seen + 0.5))
        self.mean_length = max(1.0, float(np.mean([len(d) for d in documents]))) if terms else 1.0
        heads = documents[: int(np.ceil(np.sqrt(len(documents))))]
        self.heads = self._postings(heads, np.zeros(len(heads), np.int64))
        branch = self._best(self.heads, np.zeros(len(terms), np.int64), terms)
        order = np.argsort(branch, kind="stable")
        self.members = self._postings([documents[i] for i in order], branch[order])
        self.first = np.searchsorted(branch[order], np.arange(len(heads) + 1))

    def _terms(self, documents: list[np.ndarray]) -> list[np.ndarray]:
        telling = [np.unique(d[self.telling.take(d, mode="clip")]) for d in documents]
        return [t if len(t) >= ENOUGH_TERMS else np.unique(d) for t, d in zip(telling, documents, strict=True)]

    def _postings(self, documents: list[np.ndarray], branch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Keys of branch and term in order, with place in the branch and score, and the largest branch's size."""
        if not documents:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), 1
        counted = [np.unique(d, return_counts=True) for d in documents]
        owner = np.repeat(np.arange(len(documents)), [len(t) for t, _ in counted])
        term, times = (np.concatenate(x).astype(np.int64) for x in zip(*counted, strict=True))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * np.array([len(d) for d in documents]) / self.mean_length)
        score = self.weights[term] * times * (SATURATION + 1) / (times + norm[owner])
        place = np.arange(len(documents)) - np.searchsorted(branch, branch)
        key = (branch[owner] << 32) + term
        order = np.argsort(key, kind="stable")
        return key[order], place[owner][order], score[order], int(place.max()) + 1

    @staticmethod
    def _best(postings: tuple, branch: np.ndarray, terms: list[np.ndarray]) -> np.ndarray:
        """For each document, given by its distinct terms, the place with the best score in its branch."""
        key, place, score, width = postings
        if not terms:
            return np.zeros(0, np.int64)
        document = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        wanted = (branch[document] << 32) + np.concatenate(terms).astype(np.int64)
        start = np.searchsorted(key, wanted)
        found = np.searchsorted(key, wanted, "right") - start
        at = np.arange(found.sum()) + np.repeat(start - np.cumsum(found) + found, found)
        totals = np.bincount(np.repeat(document, found) * width + place[at], score[at], len(terms) * width)
        return totals.reshape(len(terms), width).argmax(1)

    def nearest(self, documents: list[np.ndarray]) -> np.ndarray:
        """The number of each document's landmark; landmarks of a branch have adjacent numbers."""
        terms = self._terms(documents)
        branch = self._best(self.heads, np.zeros(len(terms), np.int64), terms)
        return self.first[branch] + self._best(self.members, branch, terms)


def landmarks(docs: DataFrame, tokenizer_file: str, end_id: int, shard_tokens: int) -> Landmarks:
    """Landmarks in proportion to the text, chosen by a hash; none if all fits one shard."""
    rows, size = docs.agg(F.count("text"), F.sum(F.octet_length("text"))).first()
    shards = (size or 0) / 4 / shard_tokens  # a token has about four bytes
    if shards <= 1:
        return Landmarks([])
    every = max(1, round(rows / min(shards * LANDMARKS, MOST_LANDMARKS)))
    chosen = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).where("text is not null").distinct()
    ids = token_table(chosen.withColumn("doc_id", F.lit(0)), tokenizer_file, end_id, Landmarks([])).select("ids").collect()
    return Landmarks([np.frombuffer(x, "<u4") for x in sorted(bytes(r["ids"]) for r in ids)])


def token_table(docs: DataFrame, tokenizer_file: str, end_id: int, marks: Landmarks) -> DataFrame:
    """(doc_id, ids, size, mark): each text's token ids and ``end_id``, as unsigned 32-bit integers, their count and landmark."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    last = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                ids = [i + last for i in encode([t or "" for t in part["text"].to_pylist()])]
                documents = [np.frombuffer(i, "<u4") for i in ids]
                size, mark = pa.array([len(d) for d in documents], pa.int64()), pa.array(shared.value.nearest(documents), pa.int64())
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary()), size, mark], ["doc_id", "ids", "size", "mark"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, size bigint, mark bigint")


def sharded(tokens: DataFrame, shard_tokens: int) -> DataFrame:
    """``tokens`` with each shard in a partition of its own.

    Landmarks are laid end to end by the ids they hold and cut into shards of about
    ``shard_tokens``, at most twice that. A landmark stays whole unless it holds more
    than a shard; then its documents are dealt evenly to several.
    """
    held = sorted(map(tuple, tokens.groupBy("mark").agg(F.sum("size")).collect()))
    places, before = [], 0
    for mark, size in held:
        parts = -(-size // shard_tokens)
        places.append((mark, before / shard_tokens, size / shard_tokens / parts, parts))
        before += size
    shards = max(1, -(-before // shard_tokens))
    table = tokens.sparkSession.createDataFrame(places, "mark bigint, begin double, step double, parts bigint")
    part = F.pmod(F.xxhash64("row"), "parts")
    shard = F.least(F.floor(F.col("begin") + (part + 0.5) * F.col("step")), F.lit(shards - 1)).cast("int")
    placed = tokens.withColumn("row", F.monotonically_increasing_id()).join(F.broadcast(table), "mark")
    return placed.select("doc_id", "ids", shard.alias("shard")).repartitionById(shards, "shard").select("doc_id", "ids")


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u4") for x in batch["ids"].to_pylist()]


def term_weights(tokens: DataFrame) -> tuple[np.ndarray, float]:
    """Inverse document frequency per token id over all documents, and the mean length.

    What reaches the driver is one count per id of the vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(1, np.int64), 0
        for batch in batches:
            for ids in _ids(batch):
                total += len(ids)
                if len(seen) <= ids.max():
                    seen = np.pad(seen, (0, int(ids.max()) + 1 - len(seen)))
                seen[np.unique(ids)] += 1
        terms = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(np.r_[terms, -1]), pa.array(np.r_[seen[terms], total])], ["term", "docs"])

    counts = tokens.select("ids").mapInArrow(run, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs")).collect()
    found = dict(map(tuple, counts))
    total, rows = found.pop(-1, 0), max(1, tokens.count())
    weights = np.zeros(max(found, default=0) + 1)
    for term, docs in found.items():
        weights[term] = np.log(1 + (rows - docs + 0.5) / (docs + 0.5))
    return weights, max(1.0, total / rows)


class Bm25Index:
    """Inverted index over one shard of documents given as token ids.

    Terms found in more than a quarter of the documents have a row with a score for every
    document; the others have lists of the documents that hold them.
    """

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray, mean_length: float):
        counted = [np.unique(d, return_counts=True) for d in documents]
        owner = np.repeat(np.arange(len(documents)), [len(t) for t, _ in counted])
        term, times = (np.concatenate(x) for x in zip(*counted, strict=True))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * np.array([len(d) for d in documents]) / mean_length)
        score = weights[term] * times * (SATURATION + 1) / (times + norm[owner])
        common = np.bincount(term, minlength=len(weights)) * 4 > len(documents)
        row = np.cumsum(common) - 1
        self.rows = np.zeros((int(common.sum()), len(documents)))
        self.rows[row[term[common[term]]], owner[common[term]]] = score[common[term]]
        self.common = [row[t[common[t]]] for t, _ in counted]
        self.rare = [t[~common[t]] for t, _ in counted]
        order = np.argsort(term, kind="stable")
        order = order[~common[term[order]]]
        self.owner, self.score = owner[order], score[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def scores(self, document: int) -> np.ndarray:
        """Every document's BM25 score for the distinct terms of one of them."""
        totals = self.rows[self.common[document]].sum(axis=0)
        terms = self.rare[document]
        lists = [slice(a, b) for a, b in zip(self.starts[terms].tolist(), self.starts[terms + 1].tolist(), strict=True)]
        if lists:
            owners = np.concatenate([self.owner[s] for s in lists])
            totals += np.bincount(owners, np.concatenate([self.score[s] for s in lists]), len(totals))
        return totals


def related_order(index: Bm25Index, lengths: np.ndarray, window: int) -> Iterator[int]:
    """All documents, each followed by those that best fill the rest of its window."""
    unused = np.ones(len(lengths), bool)
    seed, room = 0, window
    while True:
        unused[seed] = False
        yield seed
        room = (room - lengths[seed]) % window or window
        scores = index.scores(seed)
        free = np.flatnonzero(unused)
        if not len(free):
            return
        for neighbour in free[np.argsort(-scores[free], kind="stable")]:
            if lengths[neighbour] >= room:  # it overflows this window, and its rest seeds the next
                seed = int(neighbour)
                break
            unused[neighbour] = False
            yield int(neighbour)
            room -= lengths[neighbour]
        else:
            return


def lay_out(lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for documents laid end to end.

    What is left after the last full window is cut into powers of two, which need
    no padding.
    """
    total = sum(lengths)
    sizes = [window] * (total // window) + [1 << b for b in range(window.bit_length(), -1, -1) if total % window >> b & 1]
    pieces, sequence, offset = [], 0, 0
    for document, length in enumerate(lengths):
        start = 0
        while start < length:
            take = min(length - start, sizes[sequence] - offset)
            pieces.append((document, start, take, sequence, offset))
            start, offset = start + take, offset + take
            if offset == sizes[sequence]:
                sequence, offset = sequence + 1, 0
    return pieces


def packed(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, shard_tokens: int = 2_000_000
) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most ``window`` ids.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids (binary,
    unsigned little-endian 32-bit). Every id of every document, its ``end_id``
    included, lies in exactly one piece. Each row is a document of its own, also
    when rows repeat; null and empty texts consist of ``end_id``; other columns
    are ignored; an empty table gives no pieces. Tasks hold about
    ``shard_tokens`` ids each.
    """
    marks = landmarks(docs, tokenizer_file, end_id, shard_tokens)
    tokens = stored(token_table(docs, tokenizer_file, end_id, marks), "token-ids")
    weights, mean_length = term_weights(tokens)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def pack(doc_ids: list, documents: list[np.ndarray], first: int) -> pa.RecordBatch:
        lengths = np.array([len(d) for d in documents])
        order = list(related_order(Bm25Index(documents, shared.value, mean_length), lengths, window))
        pieces = lay_out(lengths[order].tolist(), window)
        at, start, length, sequence, offset = (np.array(x) for x in zip(*pieces, strict=True))
        own = np.array(order)[at]
        ids = [documents[d][s : s + n].tobytes() for d, s, n in zip(own.tolist(), start.tolist(), length.tolist(), strict=True)]
        columns = [pa.array([doc_ids[d] for d in own], id_type), *map(pa.array, (start, length, lengths[own], first + sequence, offset))]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.record_batch([*columns, pa.array(ids, pa.binary())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch["ids"].to_pylist(), batch["doc_id"].to_pylist(), strict=True)]
        if rows:
            rows.sort(key=lambda row: (row[0], str(row[1])))  # a repeated task packs alike
            documents = [np.frombuffer(ids, "<u4") for ids, _ in rows]
            yield pack([doc_id for _, doc_id in rows], documents, TaskContext.get().partitionId() << 40)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    id_type = pa.from_numpy_dtype(np.int32) if kind == "int" else pa.int64() if kind == "bigint" else pa.string()
    return sharded(tokens, shard_tokens).mapInArrow(
        run,
        f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )


def packed_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The packing plan of ``docs``, with a checksum in place of the ids themselves.

    The tokenizer defaults to the 50k byte-level BPE in the folder TOKENIZER_DIR.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(docs, file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 token ids beside related documents."""
    return packed_digests(read_table(spark, data_dir, "documents"))
