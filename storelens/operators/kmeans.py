"""k-means sweeps: all restarts of all k are fitted in the same passes over the points.

One fit on a few features needs many short passes, and a sweep many fits.  Here a pass
compares every point with the centres of all fits that still move, so a sweep takes as
many passes as its slowest fit.  Points are kept in blocks that NumPy reads as they are;
each task returns sums per centre, and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_SCHEMA = "k int, inertia double, cents array<array<double>>, iterations int, converged boolean"


def as_blocks(points: DataFrame) -> DataFrame:
    """Points spread over all cores and packed: ``codes`` (hashes of ids) and coordinates ``x``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                codes, x = rows.column("code").to_numpy(), rows.column("x").flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "x": [x.tobytes()]})

    tasks = max(points.sparkSession.sparkContext.defaultParallelism, 1)
    coded = points.repartition(tasks, "_id").select(F.xxhash64("_id").alias("code"), "x")
    return coded.mapInArrow(pack, "codes binary, x binary")


def _per_task(blocks: DataFrame, width: int, summarise: Callable[[Iterator[tuple]], np.ndarray]) -> list[np.ndarray]:
    """What ``summarise`` makes of each task's blocks, given as (codes, points)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for rows in batches for pair in zip(rows.column("codes"), rows.column("x"), strict=True))
        arrays = (
            (np.frombuffer(codes.as_buffer(), np.uint64), np.frombuffer(x.as_buffer()).reshape(-1, width)) for codes, x in pairs
        )
        yield pa.RecordBatch.from_pydict({"result": [summarise(arrays).tobytes()]})

    return [np.frombuffer(row["result"]) for row in blocks.mapInArrow(run, "result binary").collect()]


def _uniform(codes: np.ndarray, draw: int) -> np.ndarray:
    """A number in (0, 1) per code and draw, the same in any partitioning."""
    z = codes + np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(12)).astype(float) / 2.0**52 + 2.0**-54


def starts(blocks: DataFrame, width: int, k: int, restarts: int, seed: int) -> list[np.ndarray]:
    """k-means++ starts: ``k`` points each, drawn by squared distance to those drawn before.

    The point with the smallest exponential draw over its weight wins, so every step is one
    pass for all starts.  With fewer distinct points than ``k``, a start has fewer.
    """
    chosen = [np.empty((0, width)) for _ in range(restarts)]
    for step in range(k):

        def best(arrays: Iterator[tuple], chosen: list = chosen, step: int = step) -> np.ndarray:
            found = np.full((restarts, 1 + width), np.inf)
            for codes, x in arrays:
                for r, centres in enumerate(chosen):
                    weight = np.min([((x - c) ** 2).sum(axis=1) for c in centres], axis=0) if step else np.ones(len(x))
                    wait = np.full(len(x), np.inf)
                    np.divide(-np.log(_uniform(codes, (seed + r) * 1000 + step)), weight, out=wait, where=weight > 0)
                    first = wait.argmin()
                    if wait[first] < found[r, 0]:
                        found[r] = wait[first], *x[first]
            return found

        drawn = np.array([t.reshape(restarts, -1) for t in _per_task(blocks, width, best)])
        for r in range(restarts):
            winner = drawn[drawn[:, r, 0].argmin(), r]
            if np.isfinite(winner[0]):
                chosen[r] = np.vstack([chosen[r], winner[1:]])
    return chosen


def _sums(blocks: DataFrame, width: int, fits: list[np.ndarray]) -> list[np.ndarray]:
    """Per fit and centre: the sum of its nearest points, their number and their squared distance."""
    ends = np.cumsum([0, *map(len, fits)])
    centres = np.vstack(fits)

    def add(arrays: Iterator[tuple]) -> np.ndarray:
        total = np.zeros((len(centres), width + 2))
        for _, x in arrays:
            away = (centres**2).sum(axis=1)[:, None] - 2 * centres @ x.T
            own, member = (x**2).sum(axis=1), np.zeros(away.shape)
            for low, high in zip(ends[:-1], ends[1:], strict=True):
                nearest, least = np.zeros(len(x), np.int64), away[low].copy()
                for c in range(1, high - low):
                    nearest[away[low + c] < least] = c
                    np.minimum(least, away[low + c], out=least)
                member[low + nearest, np.arange(len(x))] = 1
                total[low:high, -1] += np.bincount(nearest, np.maximum(least + own, 0), high - low)
            total[:, :-1] += member @ np.column_stack([x, np.ones(len(x))])
        return total

    total = sum(t.reshape(len(centres), -1) for t in _per_task(blocks, width, add))
    return [total[low:high] for low, high in zip(ends[:-1], ends[1:], strict=True)]


def fit_many(
    points: DataFrame,
    ks: Sequence[int],
    restarts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-4,
) -> DataFrame:
    """Best of ``restarts`` fits per k by inertia: ``k, inertia, cents, iterations, converged``.

    ``points`` has ``_id`` and ``x array<double>``.  A fit has converged when no centre
    moves by more than ``tol``; ``converged`` is false when ``max_iter`` passes came first.
    With fewer distinct points than k, a fit has fewer centres; without any point there
    are no rows.
    """
    spark = points.sparkSession
    one = points.select(F.size("x").alias("width")).first()
    if one is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    width, blocks = one["width"], as_blocks(points).persist()
    try:
        drawn = starts(blocks, width, max(ks), restarts, seed)
        sizes = [int(k) for k in sorted(ks) for _ in drawn]
        fits = [start[:k] for k in sorted(ks) for start in drawn]
        passes, moving = [0] * len(fits), list(range(len(fits)))
        while moving and passes[moving[0]] < max_iter:
            still = []
            for f, total in zip(moving, _sums(blocks, width, [fits[f] for f in moving]), strict=True):
                count = total[:, width : width + 1]
                centres = np.where(count > 0, total[:, :width] / np.maximum(count, 1), fits[f])
                if ((centres - fits[f]) ** 2).sum(axis=1).max() > tol * tol:
                    still.append(f)
                fits[f], passes[f] = centres, passes[f] + 1
            moving = still
        inertia = [float(total[:, -1].sum()) for total in _sums(blocks, width, fits)]
    finally:
        blocks.unpersist()
    best = [min((f for f in range(len(fits)) if sizes[f] == k), key=inertia.__getitem__) for k in sorted(set(sizes))]
    rows = [(sizes[f], inertia[f], fits[f].tolist(), passes[f], f not in moving) for f in best]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def assign(points: DataFrame, models: DataFrame, key: str = "_id") -> DataFrame:
    """``k, key, cluster`` for every point and every model (nearest centre, ties to the lowest)."""
    squares = F.transform(
        "cents", lambda c: F.aggregate(F.zip_with("x", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, d: s + d)
    )
    measured = points.crossJoin(F.broadcast(models.select("k", "cents"))).select("k", key, squares.alias("_d"))
    return measured.select("k", key, (F.array_position("_d", F.array_min("_d")) - 1).cast("int").alias("cluster"))


def as_points(df: DataFrame, columns: Sequence[str], key: str = "customer_id") -> DataFrame:
    """``_id`` and the feature array ``x`` of every row."""
    return df.select(F.col(key).alias("_id"), F.array(*[F.col(c).cast("double") for c in columns]).alias("x"))
