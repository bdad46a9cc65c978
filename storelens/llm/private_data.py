"""Finds e-mail addresses, IP addresses, card and phone numbers in documents.

Strict formats are always taken. Beside them, generous generators propose
everything that resembles such data, also in unusual spelling, and overlapping
proposals are allowed. Boosted trees judge each proposal by its format and its
surroundings; they learn from strict spans rewritten in unusual spelling where
they stand. A threshold per kind, calibrated on documents that were not learned
from, selects what is added.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from storelens.llm.boosting import BoostedTrees
from storelens.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Starts only where a run of digits does, so that long runs are read once.
IP = re.compile(r"([0-9](?<![0-9]{2})[0-9]*+)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT_SIGN = re.compile(r" ?(?:@|\(at\)|\[at\]) ?")
DOT = r" ?(?:\.|\((?:dot|\.)\)|\[(?:dot|\.)\]) ?"
LOOSE_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+")
LOOSE_IP = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:(?:{DOT}|-)[0-9]{{1,3}}){{3}}(?![0-9])")
NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[ ().:/-]{0,2}[0-9]){6,}")
CUES = re.compile(r"mail|contact|call|phone|tel|fax|card|visa|iban|ip\b|host|address", re.IGNORECASE)
CODES = re.compile(r"[=#\"'_/\\]|version|isbn|order|id\b", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def _emails(text: str, at_sign: re.Pattern, domain: re.Pattern) -> Iterator[Span]:
    """Addresses around each at sign; the name reaches back as far as its characters go."""
    free = 0
    for sign in at_sign.finditer(text):
        before = text[free : sign.start()]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        host = domain.match(text, sign.end()) if name else None
        if host:
            yield "email", sign.start() - name, host.end()
        free = (host or sign).end()


def strict_spans(text: str) -> list[Span]:
    """Spans in strict format by kind, leftmost first and without overlap inside a kind."""
    spans = list(_emails(text, re.compile("@"), DOMAIN)) if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
            spans.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def proposals(text: str) -> list[Span]:
    """Everything that resembles private data; a number is proposed as every kind it may be."""
    # A full stop may end the address or belong to it, so both readings are proposed.
    spans = [*_emails(text, AT_SIGN, LOOSE_DOMAIN), *_emails(text, AT_SIGN, DOMAIN)]
    spans += [("ip", m.start(), m.end()) for m in LOOSE_IP.finditer(text)]
    for m in NUMBER.finditer(text):
        digits = len(_digits(m[0]))
        kinds = [("ip", digits <= 12 and len(re.findall("[0-9]+", m[0])) == 4), ("card", digits >= 13), ("phone", digits <= 15)]
        spans += [(kind, m.start(), m.end()) for kind, may_be in kinds if may_be]
    return list(dict.fromkeys(spans))


def loose_spellings(kind: str, own: str) -> list[str]:
    """Unusual spellings of a strict span."""
    if kind == "email":
        name, host = own.split("@")
        signs = [("(at)", "."), (" (at) ", "."), ("[at]", "[dot]"), (" [at] ", " [dot] "), (" (at) ", " (dot) "), (" @ ", "."), ("@", "[.]")]
        return [name + at + host.replace(".", dot) for at, dot in signs]
    groups = re.findall("[0-9]+", own)
    if kind == "ip":
        return [dot.join(groups) for dot in ("[.]", "(.)", "[dot]", " (dot) ", " . ", ". ", "-")]
    if kind == "card":
        digits = _digits(own)
        return [mark.join(re.findall("[0-9]{1,4}", digits)) for mark in (".", "/", "  ", "- ", ":")]
    spelled = [own[1:], "00" + own[1:], *(mark.join(groups) for mark in (" ", ".", "-", "/", ""))]
    if sum(map(len, groups[1:])) >= 7:  # without the country's code
        spelled += [mark.join(groups[1:]) for mark in (" ", ".", "-", "/", "")]
        spelled.append(f"({groups[1]}) " + "-".join(groups[2:]))
    return spelled


def features(text: str, span: Span) -> list[float]:
    """Format of the span and what stands around it."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 10]
    digits, groups = _digits(own), re.findall("[0-9]+", own)
    return [
        KINDS.index(kind), len(own), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        own.count(" "), own.count("."), own.count("-"), own.count("("), own.startswith("+"), own.count("@"),
        len(own.rsplit(".", 1)[-1]), bool(digits) and passes_luhn(digits), len(set(digits)),
        before[-1:].isalnum(), after[:1].isalnum(), before[-1:].isspace() or not before,
        CUES.search(before) is not None, CODES.search(before + after) is not None,
    ]


@dataclass
class SpanModel:
    """Judges proposals; without a threshold for a kind it adds none of that kind."""

    trees: BoostedTrees | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def added(self, text: str, strict: list[Span]) -> list[Span]:
        """Selected proposals that overlap neither a strict span nor a better proposal."""
        if not self.thresholds:
            return []
        used = _covered(text, strict)
        free = [s for s in proposals(text) if s[0] in self.thresholds and 1 not in used[s[1] : s[2]]]
        if not free:
            return []
        scores = self.trees.probability(np.array([features(text, s) for s in free], float))
        taken: list[Span] = []
        for score, span in sorted(zip(scores.tolist(), free, strict=True), key=lambda x: (-x[0], x[1])):
            kind, start, end = span
            if score >= self.thresholds[kind] and 1 not in used[start:end]:
                taken.append(span)
                used[start:end] = b"\1" * (end - start)
        return taken


def _covered(text: str, spans: list[Span]) -> bytearray:
    """One for each character of ``text`` inside a span, else zero."""
    marks = bytearray(len(text))
    for _, start, end in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


def _rewritten(text: str, span: Span) -> Iterator[tuple[Span, list[float], bool]]:
    """Proposals on loose spellings of a strict span where it stands, and whether kind and extent are right."""
    kind, start, end = span
    before, after = text[max(0, start - 60) : start], text[end : end + 60]
    for own in loose_spellings(kind, text[start:end]):
        changed, right = before + own + after, (kind, len(before), len(before) + len(own))
        used = _covered(changed, strict_spans(changed))
        for found in proposals(changed):
            if found[1] < right[2] and found[2] > right[1] and 1 not in used[found[1] : found[2]]:
                yield found, features(changed, found), found == right


def fit_spans(texts: list[str], precision: float = 0.98) -> SpanModel:
    """Learn from loose spellings of strict spans which proposals are private data.

    What else resembles private data in the texts is of unknown truth. Trees that
    tell it from the rewritten spans come first: what they score far below every
    rewritten span of its kind counts as false, and the rest is left out, as it
    may well be private. Every fifth text is kept for calibration: a kind's
    threshold is the lowest score from which at least ``precision`` of its
    proposals there are true.
    """
    rows, truth, kinds, apart, unknown = [], [], [], [], []

    def add(span: Span, row: list[float], true: bool, n: int, unsure: bool) -> None:
        for column, value in zip((rows, truth, kinds, apart, unknown), (row, true, span[0], n % 5 == 0, unsure), strict=True):
            column.append(value)

    for n, text in enumerate(texts):
        strict = strict_spans(text)
        used = _covered(text, strict)
        for span in strict[:: 1 + len(strict) // 50]:  # one crowded text does not outweigh the others
            for found, row, right in _rewritten(text, span):
                add(found, row, right, n, False)
        for span in proposals(text):
            if 1 not in used[span[1] : span[2]]:
                add(span, features(text, span), False, n, True)
    x, y, held, kind, unsure = np.array(rows, float), np.array(truth, float), np.array(apart, bool), np.array(kinds), np.array(unknown, bool)
    if len(np.unique(y[~held])) < 2:
        return SpanModel()
    first = BoostedTrees().fit(x[~held], y[~held]).probability(x)
    known = ~unsure
    for name in KINDS:
        sure = (kind == name) & (y == 1) & held
        if sure.any():
            known |= (kind == name) & (first < first[sure].min() / 2)
    x, y, held, kind = x[known], y[known], held[known], kind[known]
    if len(np.unique(y[~held])) < 2:
        return SpanModel()
    model = SpanModel(BoostedTrees().fit(x[~held], y[~held]))
    for name in KINDS:
        own = held & (kind == name)
        if own.any():
            scores = model.trees.probability(x[own])
            order = np.argsort(-scores, kind="stable")
            right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
            last = np.r_[scores[order][1:] != scores[order][:-1], True]  # equal scores pass together
            fine = np.flatnonzero((right >= precision) & last)
            if len(fine):
                model.thresholds[name] = max(0.5, float(scores[order][fine[-1]]))
    return model


def private_spans(docs: DataFrame, training_rows: int = 4000) -> DataFrame:
    """Private data in every document.

    Returns the columns of ``docs`` with two more: strict_spans and all_spans,
    arrays of (kind, start, end) in code points, end exclusive, ordered by kind
    (email, ip, card, phone), then start. Existing columns of these names are
    replaced. The trees learn from at most ``training_rows`` documents, chosen by
    a hash of doc_id. Null and empty texts hold no spans; repeated rows get equal
    spans.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(training_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most training_rows ids
    sample = found.groupBy("doc_id").agg(F.min("text").alias("text")).where("text is not null").orderBy("doc_id")
    model = docs.sparkSession.sparkContext.broadcast(fit_spans([r["text"] for r in sample.select("text").collect()]))

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    order = lambda s: (KINDS.index(s[0]), *s[1:])
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(spans, key=order)]

    kept = docs.drop("strict_spans", "all_spans")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, every = [], []
            for text in batch.column(at).to_pylist():
                own = strict_spans(text or "")
                strict.append(as_rows(own))
                every.append(as_rows(own + model.value.added(text or "", own)))
            columns = [*batch.columns, pa.array(strict, pa.list_(span)), pa.array(every, pa.list_(span))]
            yield pa.record_batch(columns, [*batch.schema.names, "strict_spans", "all_spans"])

    listed = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))
    schema = StructType([*kept.schema.fields, StructField("strict_spans", listed), StructField("all_spans", listed)])
    return kept.mapInArrow(run, schema)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each private span replaced by its kind in angle brackets."""
    names = docs.columns
    ordered = F.array_sort(F.transform("all_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))
    text = F.col("text")

    def step(done: Column, s: Column) -> Column:
        since = F.greatest(done["at"], s["start"])
        piece = text.substr((done["at"] + 1).cast("int"), (since - done["at"]).cast("int"))
        return F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(F.concat(done["out"], piece, F.lit("<"), s["kind"], F.lit(">")).alias("out"), s["end"].alias("at"))
        )

    clean = F.aggregate(
        ordered, start, step, lambda d: F.concat(d["out"], text.substr((d["at"] + 1).cast("int"), F.length(text)))
    )
    masked = F.when(F.size("all_spans") > 0, clean).otherwise(text)
    return private_spans(docs).withColumn("text", masked).select(*names)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def span_report(docs: DataFrame) -> DataFrame:
    """Private data per document: counts by strict format, their digest and all spans found."""
    found = private_spans(docs.select("doc_id", "text"))
    return found.select(
        "doc_id", *[_count("strict_spans", k).alias(f"n_{k}") for k in KINDS], F.sha2(_listed("strict_spans"), 256).alias("base_sha256"), _listed("all_spans").alias("spans")
    )


def private_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The private data of every document."""
    return span_report(read_table(spark, data_dir, "documents"))
