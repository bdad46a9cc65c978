"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every row. A query walks it
best bin first: a priority queue always opens the most promising node left.
How many leaves a query visits is calibrated against an exact search of the
whole table, widening the visit until the wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

#: Rows of one leaf that a task holds at a time; larger leaves are split.
BLOCK_ROWS = 4096


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def _split(rows: np.ndarray, ways: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means; the centre number of every row."""
    centres = rows[rng.choice(len(rows), ways, replace=False)]
    for _ in range(rounds):
        near = np.argmax(rows @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)
        centres = np.stack([rows[near == k].mean(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
    return np.argmax(rows @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)


def fit_tree(sample: np.ndarray, ways: int = 8, leaf_rows: int = 64, seed: int = 0) -> tuple[Node, int]:
    """A k-means tree over ``sample`` and its number of leaves."""
    rng, leaves = np.random.default_rng(seed), 0
    root = Node(sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1]))
    open_nodes = [(root, sample)]
    while open_nodes:
        node, rows = open_nodes.pop()
        parts = _split(rows, ways, rng) if len(rows) > max(leaf_rows, ways) else np.zeros(len(rows), int)
        if len(np.unique(parts)) < 2:  # small enough, or all rows alike
            node.leaf, leaves = leaves, leaves + 1
            continue
        for k in np.unique(parts):
            own = rows[parts == k]
            node.children.append(Node(own.mean(axis=0)))
            open_nodes.append((node.children[-1], own))
    return root, leaves


def leaf_of(root: Node, rows: np.ndarray) -> np.ndarray:
    """The leaf that holds each row: the nearest centre at every level."""
    out = np.zeros(len(rows), np.int32)
    todo = [(root, np.arange(len(rows)))]
    while todo:
        node, at = todo.pop()
        if node.leaf >= 0:
            out[at] = node.leaf
        elif len(at):
            centres = np.stack([c.centre for c in node.children])
            near = np.argmax(rows[at] @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)
            todo += [(c, at[near == k]) for k, c in enumerate(node.children)]
    return out


def best_bins(root: Node, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves in best-bin-first order for an inner-product query."""
    found: list[int] = []
    queue = [(0.0, 0, root)]
    pushed = 1
    while queue and len(found) < visits:
        _, _, node = heapq.heappop(queue)
        if node.leaf >= 0:
            found.append(node.leaf)
            continue
        for child, score in zip(node.children, np.stack([c.centre for c in node.children]) @ query, strict=True):
            heapq.heappush(queue, (-float(score), pushed, child))
            pushed += 1
    return found


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products in double precision, added up component by component.

    Equal vectors get equal scores wherever they lie, so ties stay ties.
    """
    out = np.zeros((len(queries), len(rows)))
    for q, r in zip(queries.T.astype(np.float64), rows.T.astype(np.float64), strict=True):
        out += np.multiply.outer(q, r)
    return out


def top_rows(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, score) of each query's ``k`` best rows other than itself."""
    out = []
    for lo in range(0, len(queries), 256):
        scores = inner_products(queries[lo : lo + 256], rows)
        for qid, own in zip(query_ids[lo : lo + 256], scores, strict=True):
            others = np.flatnonzero(ids != qid)
            if len(others) > k:
                others = others[own[others] >= np.partition(own[others], len(others) - k)[len(others) - k]]
            best = others[np.lexsort((ids[others], -own[others]))[:k]]
            out.append((np.full(len(best), qid), ids[best], own[best]))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, 0))


def _merge(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best rows out of what the blocks returned."""
    entry = F.struct((-F.col("score")).alias("less"), F.col("vec_id"))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.less")).alias("score")
    )


def _best_of_task(found: DataFrame, k: int, held: int = 1_000_000) -> DataFrame:
    """Leave out rows that ``k`` better ones of the same task already beat, before they are shuffled.

    Results are reduced whenever ``held`` rows have gathered. When that no longer halves
    them, they are passed on, so a task holds a bounded number.
    """

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id", sort=False).head(k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered, size = [], 0
        for batch in batches:
            gathered.append(batch)
            size += len(batch)
            if size > held:
                gathered = [best(pd.concat(gathered))]
                size = len(gathered[0])
                if size > held // 2:
                    yield gathered.pop()
                    size = 0
        if gathered:
            yield best(pd.concat(gathered))

    return found.mapInPandas(run, RESULT)


RESULT = "query_id bigint, vec_id bigint, score double"


def exact_search(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """Brute force for a small, stated set of queries, block by block over all rows."""
    query_ids, vectors = queries["vec_id"].to_numpy(), _stack(queries["embedding"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = top_rows(query_ids, vectors, batch["vec_id"].to_numpy(), _stack(batch["embedding"]), k)
            yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), best, strict=True)))

    return _merge(rows.select("vec_id", "embedding").mapInPandas(run, RESULT), k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    target_recall: float = 0.97,
    sample_rows: int = 20_000,
    calibration_queries: int = 200,
) -> DataFrame:
    """Each query row's ``k`` nearest rows by inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the query rows. All
    rows are indexed and searched; only the tree is fitted on at most
    ``sample_rows`` of them. At most ``calibration_queries`` queries are also
    answered exactly, and leaf visits widen until ``target_recall`` of their true
    neighbours lie in visited leaves. A query with fewer than ``k`` candidates in
    those leaves visits all leaves. Returns query_id, rank, vec_id and score,
    nearest first, ties to the smaller vec_id. Null vec_ids and vectors that are
    null, zero or not finite take no part. A repeated row is a repeated result, but
    a vec_id asks only once, with its smallest vector; an empty table gives no rows.
    """
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    order = F.xxhash64("vec_id")
    sample = good.orderBy(order).limit(sample_rows).select("embedding").toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    root, leaves = fit_tree(_stack(sample["embedding"]).astype(np.float64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _stack(batch.column("embedding").to_pandas())
            leaf = leaf_of(root, rows) if len(rows) else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

    element = good.schema["embedding"].dataType.simpleString()
    indexed = stored(
        good.mapInArrow(place, f"vec_id bigint, embedding {element}, asks boolean, leaf int"), "vector-index"
    )

    asked = indexed.where("asks").dropDuplicates(["vec_id"]).orderBy(order).limit(calibration_queries).toPandas()
    truth = exact_search(indexed, asked, k).join(indexed.select("vec_id", "leaf"), "vec_id").toPandas()
    visits = calibrated_visits(root, leaves, asked, truth, target_recall)
    return _merge(_best_of_task(_search_leaves(indexed, root, visits, leaves, k), k), k)


def calibrated_visits(root: Node, leaves: int, asked: pd.DataFrame, truth: pd.DataFrame, target: float) -> int:
    """The fewest leaf visits that reach ``target`` recall on exactly answered queries."""
    if truth.empty:
        return leaves
    turn = {
        (qid, leaf): n
        for qid, vector in zip(asked["vec_id"], asked["embedding"], strict=True)
        for n, leaf in enumerate(best_bins(root, np.asarray(vector), leaves), 1)
    }
    needed = np.sort([turn[key] for key in zip(truth["query_id"], truth["leaf"], strict=True)])
    return int(needed[int(np.ceil(target * len(needed))) - 1])


def _search_leaves(indexed: DataFrame, root: Node, visits: int, leaves: int, k: int) -> DataFrame:
    """Candidates from the leaves that each query visits.

    The rows of a leaf and the queries that visit it are both dealt into blocks
    of about ``BLOCK_ROWS``, and every block of rows meets every block of
    queries, so a leaf that holds much of the table is shared out over many tasks.
    """
    sizes = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}  # one row per leaf

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 64):  # each query is copied to every leaf it visits
                some, bins = batch[lo : lo + 64], []
                for vector in some["embedding"]:
                    bins.append(best_bins(root, vector, visits))
                    if sum(sizes.get(leaf, 0) for leaf in bins[-1]) <= k:
                        bins[-1] = best_bins(root, vector, leaves)
                yield some.assign(leaf=bins).explode("leaf")

    element = indexed.schema["embedding"].dataType.simpleString()
    tasks = int(indexed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asking = indexed.where("asks").select("vec_id", "embedding").repartition(tasks, "vec_id")
    asking = asking.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    visitors = stored(asking.mapInPandas(visit, f"vec_id bigint, embedding {element}, leaf int"), "leaf-visits")
    guests = {r["leaf"]: r["count"] for r in visitors.groupBy("leaf").count().collect()}

    def blocks(counts: dict[int, int]) -> Column:
        pairs = [F.lit(x) for leaf, n in counts.items() for x in (leaf, -(-n // BLOCK_ROWS))]
        return F.coalesce(F.element_at(F.create_map(*pairs), F.col("leaf")), F.lit(1))

    def deal(df: DataFrame, own: str, own_counts: dict, other: str, other_counts: dict) -> DataFrame:
        return df.select(
            "vec_id",
            "embedding",
            "leaf",
            F.pmod(F.xxhash64("vec_id", F.lit(1)), blocks(own_counts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), blocks(other_counts) - 1)).alias(other),
        )

    def answer(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        best = top_rows(
            asked["vec_id"].to_numpy(), _stack(asked["embedding"]), rows["vec_id"].to_numpy(), _stack(rows["embedding"]), k
        )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), best, strict=True)))

    block = ["leaf", "row_block", "query_block"]
    rows = deal(indexed, "row_block", sizes, "query_block", guests).groupBy(*block)
    return rows.cogroup(deal(visitors, "query_block", guests, "row_block", sizes).groupBy(*block)).applyInPandas(
        answer, RESULT
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector, by inner product."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
