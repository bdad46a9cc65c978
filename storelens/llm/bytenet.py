"""Document quality from a small convolutional network over raw bytes, in numpy.

A document is cut into overlapping chunks that cover all of it. Learned filters
slide over each chunk and keep their strongest response; a hidden layer turns
these into chunk features; the strongest and the mean chunk features of the
document give one probability. Nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storelens.llm.common import read_table

CHUNK, STEP, WIDTH, FILTERS, HIDDEN = 256, 224, 6, 32, 16
#: Chunks that pass through the filters together, so that responses stay in cache.
BLOCK = 32


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks over the whole text, the last one padded with zero bytes."""
    count = max(0, -(-(len(text) - CHUNK) // STEP)) + 1
    data = np.zeros((count - 1) * STEP + CHUNK + WIDTH - 1, np.uint8)
    data[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK + WIDTH - 1)[::STEP]


class ByteNet:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"filters": (WIDTH, 256, FILTERS), "bias": (FILTERS,), "mix": (FILTERS, HIDDEN), "mix_bias": (HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
        scale = {"filters": 0.1, "mix": 0.25, "out": 0.25}
        self.weights = {k: (scale.get(k, 0) * rng.normal(size=s)).astype(np.float32) for k, s in shapes.items()}

    def responses(self, block: np.ndarray) -> np.ndarray:
        w = self.weights
        out = w["filters"][0][block[:, :CHUNK]]
        for i in range(1, WIDTH):
            out += w["filters"][i][block[:, i : i + CHUNK]]
        return out

    def pooled(self, data: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each chunk."""
        return np.concatenate([self.responses(data[lo : lo + BLOCK]).max(axis=1) for lo in range(0, len(data), BLOCK)])

    def combine(self, pooled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds of each document, whose chunks begin at ``starts``, and the steps to them."""
        w = self.weights
        active = np.maximum(pooled + w["bias"], 0)
        hidden = np.maximum(active @ w["mix"] + w["mix_bias"], 0)
        counts = np.diff(np.r_[starts, len(pooled)])
        top = np.maximum.reduceat(hidden, starts)
        features = np.hstack([top, np.add.reduceat(hidden, starts) / counts[:, None]])
        return features @ w["out"] + w["out_bias"], features, hidden, active, counts

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for every text."""
        pooled = [self.pooled(chunks((t or "").encode("utf-8", "surrogatepass"))) for t in texts]
        if not pooled:
            return np.empty(0)
        starts = np.cumsum([0, *(len(p) for p in pooled[:-1])])
        odds = self.combine(np.concatenate(pooled), starts)[0].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def gradient(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over documents given as chunks."""
        w, data = self.weights, np.concatenate(texts)
        starts = np.cumsum([0, *(len(t) for t in texts[:-1])])
        best = np.concatenate([self.responses(data[lo : lo + BLOCK]).argmax(axis=1) for lo in range(0, len(data), BLOCK)])
        chunk, unit = np.arange(len(data))[:, None], np.arange(FILTERS)
        seen = [data[chunk, best + i] for i in range(WIDTH)]  # the bytes under each filter's best place
        pooled = sum(w["filters"][i][seen[i], unit] for i in range(WIDTH))
        odds, features, hidden, active, counts = self.combine(pooled, starts)
        error = ((1 / (1 + np.exp(-odds)) - labels) / len(labels)).astype(np.float32)
        down = np.outer(error, w["out"])
        owner = np.repeat(np.arange(len(texts)), counts)
        at_top = hidden == features[owner, :HIDDEN]
        ties = np.add.reduceat(at_top.astype(np.float32), starts)
        to_hidden = at_top * (down[:, :HIDDEN] / ties)[owner] + (down[:, HIDDEN:] / counts[:, None])[owner]
        to_hidden *= hidden > 0
        to_pooled = (to_hidden @ w["mix"].T) * (active > 0)
        filters = np.zeros_like(w["filters"])
        for i in range(WIDTH):
            np.add.at(filters[i], (seen[i], unit), to_pooled)
        return {
            "filters": filters, "bias": to_pooled.sum(axis=0), "mix": active.T @ to_hidden, "mix_bias": to_hidden.sum(axis=0),
            "out": error @ features, "out_bias": error.sum(keepdims=True),
        }


def train(texts: list[str | None], labels: np.ndarray, steps: int = 750, rate: float = 0.004, seed: int = 0) -> ByteNet:
    """Adam over about ``steps`` shuffled batches of 32 documents."""
    net, rng = ByteNet(seed), np.random.default_rng(seed)
    data = [chunks((t or "").encode("utf-8", "surrogatepass")) for t in texts]
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    batches = -(-len(data) // 32)
    total, step = -(-steps // batches) * batches if batches else 0, 0
    while step < total:
        order = rng.permutation(len(data))
        for lo in range(0, len(order), 32):
            step += 1
            at = order[lo : lo + 32]
            for k, g in net.gradient([data[i] for i in at], labels[at]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                size = rate * (1 - step / (total + 1)) / (1 - 0.9**step)
                net.weights[k] -= (size * mean[k] / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def quality_scores(docs: DataFrame, labels: DataFrame, training_rows: int = 3000) -> DataFrame:
    """The quality probability of every document.

    ``labels`` holds doc_id and quality (0 or 1). The network learns from at most
    ``training_rows`` labelled documents outside the held-out fifth, chosen by a
    hash of doc_id; rows with a null label or id are left out. Returns the columns
    of ``docs`` with held_out and score, which replace columns of these names.
    Null and empty texts get a score too, and repeated rows equal ones. Without
    any usable label, all scores come from the untrained network.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id", "quality")).limit(training_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most training_rows ids
    sample = found.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).toPandas()
    sample = sample.sort_values(["doc_id", "quality"])
    net = train(sample["text"].tolist(), sample["quality"].to_numpy(np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(net)
    kept = docs.drop("held_out", "score").withColumn("held_out", held_out(F.col("doc_id")))
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column(at).to_pylist()), pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it counts as good (0.3 or more)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_scores(docs, read_table(spark, data_dir, "labels")).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
