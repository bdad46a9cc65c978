"""Line-first cleaning of documents with built-in functions only.

Each line is judged by itself: symbols and shouting, navigation, boilerplate and
running text without any sentence mark. Failing lines go. A document that loses
too much of its text is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.llm.expressions import let, visible, words

REPEAT_WORDS = 5

#: Phrases of page furniture, legal notices and calls to act.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    r"|accept (?:all )?cookies|subscribe to our|sign up for our|click here to|follow us on|lorem ipsum"
    r"|licen[sc]ed under|general public license)\b"
)
#: A line that is nothing but a menu entry or a trail of them.
NAVIGATION = (
    r"(?i)^\W*(?:(?:home|menu|search|log ?in|log ?out|sign in|register|about(?: us)?|contact(?: us)?|sitemap|next|previous"
    r"|back to top|read more|share|print)\W*)+$"
)
SYMBOLS = r"[#*$%&|<>{}\[\]\\^~=_]"
SENTENCE_MARK = r"[.!?:;…。！？]"


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text.

    Marks and phrases count against the line's length: a long text on one line may
    name a privacy policy once, a footer may not.
    """
    size = F.length(visible(line))

    def crowded(pattern: str, least: int, apart: int) -> Column:
        """At least ``least`` matches, and one or more in every ``apart`` visible characters."""
        return let(F.regexp_count(line, F.lit(pattern)), lambda n: (n >= least) & (n * apart >= size))

    odd = F.regexp_count(line, F.lit(SYMBOLS)) * 100 > size * 5
    shouting = (F.regexp_count(line, F.lit(r"\p{Lu}{2}")) * 100 > size * 20) | crowded("!!", 3, 100)
    trail = crowded("[|»›•·]", 3, 50)
    unmarked = ~line.rlike(SENTENCE_MARK) & line.rlike(r"(?:\S+\s+){11}\S")
    return ~(odd | shouting | trail | unmarked | line.rlike(NAVIGATION) | crowded(BOILERPLATE, 1, 200))


def repeated_window_words(tokens: Column, width: int = REPEAT_WORDS) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the row."""

    def covered(codes: Column) -> Column:
        placed = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
        again = lambda s: F.filter(
            s, lambda p, i: (p["code"] == F.get(s, i - 1)["code"]) | (p["code"] == F.get(s, i + 1)["code"])
        )
        starts = let(placed, lambda s: F.array_sort(F.transform(again(s), lambda p: p["at"])))
        state = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("end"))
        step = lambda done, at: F.struct(
            (done["total"] + at + width - F.greatest(at, done["end"])).alias("total"), (at + width).alias("end")
        )
        return F.aggregate(starts, state, step, lambda done: done["total"])

    def count(w: Column) -> Column:
        places = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width)).otherwise(F.array().cast("array<int>"))
        codes = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return let(codes, lambda c: F.when(F.size(F.array_distinct(c)) < F.size(c), covered(c)).otherwise(0))

    return let(tokens, count)


def cleaned(docs: DataFrame, least_kept: float = 0.4) -> DataFrame:
    """``docs`` judged line by line.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and text, the passing lines. base_failed marks documents of
    under ten words and those with over a fifth of their words in repeated
    five-word windows. kept also asks that passing lines hold at least
    ``least_kept`` of the visible characters. A null text counts as empty and so
    fails; repeated rows are judged alike; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        "doc_id",
        let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("again"))).alias("w"),
        F.length(visible(text)).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("bigint").alias("n_dup_lines"),
        F.array_join(F.filter(lines, line_passes), "\n").alias("text"),
    )
    n, again = F.col("w.n").cast("bigint"), F.col("w.again").cast("bigint")
    failed = (n < 10) | (again * 100 > n * 20)
    return measured.select(
        "doc_id",
        n.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        again.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (F.length(visible(F.col("text"))) >= F.col("word_chars") * least_kept)).alias("kept"),
        "text",
    )


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether line-first cleaning keeps it."""
    return cleaned(read_table(spark, data_dir, "documents")).drop("text")
