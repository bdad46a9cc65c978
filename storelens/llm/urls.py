"""Allows or blocks URLs: by rules first, else by a model of their spelling.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small labelled table. All steps are built-in functions and MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host and path prefix). A rule holds for its host and all subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and for text without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, PARTS, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):  # later ones are longer and win
        name, slash, prefix = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def grams(host: Column, path: Column, sizes: Sequence[int] = (3, 4)) -> Column:
    """Character n-grams of both parts, marked by part; ``^`` and ``$`` show the ends."""

    def cut(mark: str, whole: Column, n: int) -> Column:
        starts = F.when(F.length(whole) >= n, F.sequence(F.lit(1), F.length(whole) - n + 1))
        found = F.transform(starts, lambda i: F.concat(F.lit(mark), whole.substr(i, F.lit(n))))
        return F.coalesce(found, F.array().cast("array<string>"))

    ends = {mark: F.concat(F.lit("^"), part, F.lit("$")) for mark, part in (("h", host), ("p", path))}
    return F.concat(*[cut(mark, whole, n) for mark, whole in ends.items() for n in sizes])


def judged(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES, features: int = 1 << 14
) -> DataFrame:
    """The verdict on every page's URL.

    ``labelled`` is a small table of url and blocked (0 or 1); rows with nulls are
    left out. Returns page_id, host, path, rule, verdict (``allow`` or ``block``)
    and blocked_score, the model's probability. A null or unusual URL has empty
    parts and is judged by the model like any other. Repeated rows are judged
    alike; other columns are ignored; an empty table gives an empty result.
    """
    count = HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features")
    known = labelled.where("url is not null and blocked in (0, 1)")
    known = known.select(F.col("blocked").cast("double").alias("label"), grams(*host_and_path(F.col("url"))).alias("grams"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(count.transform(known))

    parts = pages.select("page_id", *(c.alias(n) for c, n in zip(host_and_path(F.col("url")), ("host", "path"), strict=True)))
    scored = model.transform(count.transform(parts.withColumn("grams", grams(F.col("host"), F.col("path")))))
    rule, decided = longest_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    learned = F.when(score > 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(decided, learned).alias("verdict"), score.alias("blocked_score")
    )
