"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.bytenet import quality_scores
from storelens.llm.common import read_table, stored
from storelens.llm.mixing import mixed
from storelens.llm.packing import packed
from storelens.llm.private_data import redacted
from storelens.llm.simhash import near_duplicate_groups


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` renamed, so that none is taken for a computed one."""
    return docs.toDF(*[c if c in used else f"own_{c}" for c in docs.columns])


def _restored(result: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return result.select(*[F.col(c if c in used else f"own_{c}").alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are scored like others; repeated rows stay or go together.
    """
    used = ("doc_id", "text")
    scored = quality_scores(_apart(docs, *used), read_table(spark, sf_dir, "labels"))
    return _restored(scored.where("score >= 0.3"), docs, *used)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, once if its row is repeated.

    Null and empty texts are copies of each other.
    """
    named = F.count_if(F.col("doc_id").eqNullSafe(F.col("component_id")))
    times = near_duplicate_groups(docs).groupBy(F.col("doc_id").alias("id")).agg(named.alias("times"))
    # Most documents are alone and occur once, so the join needs the ids of the others only.
    others = stored(times.where("times != 1"), "copied-documents")
    join = lambda ids, how: docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), how)
    return join(others, "left_anti").union(join(others.where("times > 1"), "left_semi").dropDuplicates(["doc_id", "text"]))


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with private data replaced by its kind; null texts stay null."""
    return redacted(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it; those without words once, a null source like any other."""
    used = ("doc_id", "text", "source")
    taken = mixed(_apart(docs, *used)).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies"))))
    return _restored(taken.where("copy > 0"), docs, *used)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, token ids included, that fill sequences of 2,048 ids; a null text is an empty one."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("private data", without_private_data),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
