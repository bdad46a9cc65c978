"""Removal of passages that repeat within or across documents.

A passage is a window of consecutive words that starts at two or more places.
Every window elects one short phrase inside it, by a rule that looks at nothing
but the window's words, so equal windows elect the same phrase. Phrases elected
twice or more point to the recurring passages. Each shard of documents compiles
an Aho-Corasick automaton of the phrases known to recur in it and streams its
texts through, which locates every occurrence. The windows around them are then
counted over the whole corpus, and only windows found twice are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

PHRASE_WORDS = 5
ODD = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Words as UTF-8, separated by ASCII white space only."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in words]), np.uint64)


def run_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit code for every run of ``width`` words."""
    count = len(codes) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * ODD + codes[i : i + count]
    out ^= out >> np.uint64(29)
    return out * ODD


def elected(codes: np.ndarray, window: int) -> np.ndarray:
    """For every window, the position of its phrase with the smallest code (the first, if equal)."""
    phrases = run_codes(codes, PHRASE_WORDS)
    span = window - PHRASE_WORDS + 1
    if len(phrases) < span:
        return np.empty(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(phrases, span).argmin(axis=1) + np.arange(len(phrases) - span + 1)


def _elected_phrases(docs: DataFrame, window: int) -> DataFrame:
    """(key, phrase, places): phrases elected in each document and at how many places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, phrases = [], []
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = split_words(text)
                if len(words) >= window:
                    at = np.unique(elected(word_codes(words), window))
                    phrases += [b" ".join(words[i : i + PHRASE_WORDS]).decode("utf-8", "surrogatepass") for i in at]
                    keys += [key] * len(at)
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(phrases, pa.string())], ["key", "phrase"])

    return docs.select("key", "text").mapInArrow(run, "key bigint, phrase string")


def locate(texts: list[list[bytes]], phrases: set[str]) -> list[np.ndarray]:
    """For each text, the word positions where any of ``phrases`` starts.

    One automaton holds all phrases; each text passes through it once.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(f" {phrase} ")
    automaton.make_automaton()
    found = []
    for words in texts:
        line = b" ".join([b"", *words, b""]).decode("utf-8", "surrogatepass")
        starts = [end - length + 1 for end, length in automaton.iter(line)] if phrases else []
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
        found.append(np.searchsorted(spaces, np.unique(np.array(starts, np.int64))))
    return found


def _candidate_windows(docs: DataFrame, window: int) -> DataFrame:
    """(key, codes): the codes of the windows whose elected phrase is a located one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [split_words(t) for t in batch["text"].to_pylist()]
            phrases = set(batch["phrases"].flatten().to_pylist())
            codes = []
            for words, places in zip(texts, locate(texts, phrases), strict=True):
                if len(places) and len(words) >= window:
                    hashes = word_codes(words)
                    held = np.zeros(len(words), bool)
                    held[places] = True
                    codes.append(run_codes(hashes, window)[held[elected(hashes, window)]].view(np.int64))
                else:
                    codes.append(np.empty(0, np.int64))
            yield pa.record_batch([batch["key"], pa.array(codes, pa.list_(pa.int64()))], ["key", "codes"])

    return docs.mapInArrow(run, "key bigint, codes array<bigint>")


def cut_windows(text: str | None, repeated: np.ndarray | None, window: int) -> tuple[str, int, int]:
    """The text without the windows whose codes are ``repeated``, its words and how many went."""
    words = split_words(text)
    gone = np.zeros(len(words) + 1, np.int64)
    if repeated is not None and len(words) >= window:
        starts = np.flatnonzero(np.isin(run_codes(word_codes(words), window).view(np.int64), repeated))
        np.add.at(gone, starts, 1)
        np.add.at(gone, starts + window, -1)
    kept = np.cumsum(gone)[:-1] == 0
    rest = words if kept.all() else [w for w, k in zip(words, kept, strict=True) if k]
    return b" ".join(rest).decode("utf-8", "surrogatepass"), len(words), len(words) - len(rest)


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every document without the passages of ``window`` words that recur anywhere.

    Returns doc_id, n_words, n_removed and text, the kept words joined by single
    spaces. Windows are judged on the input as a whole, so every copy of a
    passage goes, also within one document. Documents shorter than a window,
    null and empty texts keep all their words. Repeated rows count as separate
    documents; other columns are ignored; an empty table gives an empty result.

    Rows meet by a hash of doc_id. Documents that share one also share their
    lists of recurring windows, which changes nothing, as recurring is a
    property of the window.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    phrases = _elected_phrases(keyed, window)  # read twice; quick to find, large to keep
    recurring = stored(phrases.groupBy("phrase").count().where("count > 1").select("phrase"), "recurring-phrases")
    listed = phrases.join(recurring, "phrase").groupBy("key").agg(F.collect_set("phrase").alias("phrases"))
    near = keyed.join(listed, "key").select("key", "text", "phrases")
    windows = stored(_candidate_windows(near, window), "windows").select("key", F.explode("codes").alias("code"))
    # Written first, so that the join deals out both sides anew and can split a code that fills much of the corpus.
    repeated = stored(windows.groupBy("code").count().where("count > 1").select("code"), "repeated-windows")
    marked = windows.join(repeated, "code").groupBy("key").agg(F.collect_set("code").alias("codes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = [c.values.to_numpy() if c.is_valid else None for c in batch["codes"]]
            cut = [cut_windows(t, c, window) for t, c in zip(batch["text"].to_pylist(), repeated, strict=True)]
            texts, sizes, gone = zip(*cut, strict=True) if cut else ((), (), ())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, n_removed bigint, text string"
    return keyed.join(marked, "key", "left").select("doc_id", "text", "codes").mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 repeated words are gone."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
