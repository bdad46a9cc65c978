"""Lloyd's clustering with heap-ordered bounds.

For every vector the gap between its distances to the next-best centroid and to its own
tells how far centroids may move before it can change cluster. Each cluster keeps its
vectors in a heap, ordered by gap plus the drift that the cluster had seen when the gap
was measured. After a move, only vectors whose value does not exceed the drift so far
are popped from the top and compared with all centroids again; the others cannot have
changed. Vectors, centroids and squared distances are whole numbers, so the result is
exactly that of the plain method.

A heap holds the vectors of one Arrow batch: memory stays bounded, and tasks need nothing
from each other. Each vector's cluster and heap value are written with it after every
round. New centroids follow from the vectors that changed cluster alone.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

#: Gaps are taken a little smaller and drifts a little larger than computed, against rounding.
SLACK = 1e-9
#: Components must stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def whole_vector(vector: Column, components: int, scale: int) -> Column:
    """floor(scale * x) for every component x; null for a vector that has another length or any
    component that is null, not finite or too large (``LARGEST``)."""
    whole = F.transform(vector, lambda x: F.when(F.abs(x.cast("double") * scale) < LARGEST, F.floor(x.cast("double") * scale)))
    return F.when((F.size(vector) == components) & F.forall(whole, lambda x: x.isNotNull()), whole)


def expired(owner: np.ndarray, expires: np.ndarray, drift: np.ndarray) -> list[int]:
    """Rows whose gap may be used up: those popped from the heaps, and all without a cluster."""
    due = np.flatnonzero(owner < 0).tolist()
    for cluster, seen in enumerate((drift * (1 + SLACK)).tolist()):
        own = np.flatnonzero(owner == cluster)
        heap = list(zip(expires[own].tolist(), own.tolist(), strict=True))
        heapq.heapify(heap)
        while heap and heap[0][0] <= seen:
            due.append(heapq.heappop(heap)[1])
    return due


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((rows - centre) ** 2).sum(axis=1) for centre in centroids], axis=1)


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def reassigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """``state`` with every vector in its nearest cluster (``before``: the one it was in)."""
    names = state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("vector"), centroids.shape[1])
            before, expires = batch.column("cluster").to_numpy(), batch.column("expires").to_numpy().copy()
            cluster = before.copy()
            due = expired(before, expires, drift)
            if due:
                squares = squared_distances(vectors[due], centroids)
                cluster[due] = squares.argmin(axis=1)  # of equal distances, the first
                near = np.sqrt(np.sort(squares, axis=1))
                own, other = near[:, 0], near[:, 1] if len(centroids) > 1 else np.inf
                expires[due] = other * (1 - SLACK) - own * (1 + SLACK) + drift[cluster[due]]
            columns = [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(before), pa.array(expires)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return state.mapInArrow(run, state.schema)


def changed_sums(state: DataFrame, clusters: int, width: int) -> np.ndarray:
    """What each cluster gained and lost: its count, then the sum of every component."""
    end = lambda cluster, sign: F.struct(F.col(cluster).alias("of"), F.lit(sign).alias("sign"))
    ends = F.array(end("cluster", 1), end("before", -1))
    moves = state.where("cluster != before").select("vector", F.explode(ends).alias("end")).where("end.of >= 0")
    sums = [F.sum(F.col("end.sign") * F.col("vector")[i]) for i in range(width)]
    out = np.zeros((clusters, width + 1), np.int64)
    for row in moves.groupBy("end.of").agg(F.sum("end.sign"), *sums).collect():  # one row per cluster
        out[row[0]] = row[1:]
    return out


def clustered(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector after ``rounds`` rounds, and the final centroids.

    ``vectors`` has vec_id and vector, whole numbers below ``LARGEST`` in size; ``start`` has
    one centroid per row. Each round assigns every vector to its nearest centroid (ties: the
    smaller number), then moves each centroid to floor(mean) of its vectors; a centroid
    without vectors stays. Then vectors are assigned once more. Returns vec_id, cluster and
    distance, the squared distance to the centroid. Repeated rows count as often as they
    occur; a null vec_id is kept, a null vector is not; other columns are ignored. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not len(start):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance bigint"), start
    clusters, width = start.shape
    unassigned = [F.lit(-1).alias("cluster"), F.lit(-1).alias("before"), F.lit(0.0).alias("expires")]
    state = vectors.where("vector is not null").select("vec_id", F.col("vector").cast("array<bigint>"), *unassigned)
    centroids, drift = start.astype(np.int64), np.zeros(clusters)
    totals = np.zeros((clusters, width + 1), np.int64)
    for _ in range(rounds):
        state = stored(reassigned(state, centroids, drift), "clustered-vectors")
        totals += changed_sums(state, clusters, width)
        full = totals[:, 0] > 0
        moved = centroids.copy()
        moved[full] = totals[full, 1:] // totals[full, :1]
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        others = [np.delete(steps, c).max(initial=0.0) for c in range(clusters)]
        centroids, drift = moved, drift + steps + others

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            away = _vectors(batch.column("vector"), width) - centroids[cluster.to_numpy()]
            columns = [batch.column("vec_id"), cluster, pa.array((away**2).sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    final = reassigned(state, centroids, drift)
    return final.mapInArrow(measured, f"vec_id {kind}, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """All embeddings of 64 finite components in 16 clusters, with distances and the clusters' inertia."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", whole_vector(F.col("embedding"), 64, 64).alias("vector")).where("vector is not null")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    found, centroids = clustered(vectors, np.array([row["vector"] for row in first], np.int64), rounds)
    found = stored(found, "embedding-clusters")
    digests = [(c, hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest()) for c, centre in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(named, "cluster")
    return found.join(F.broadcast(totals), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
