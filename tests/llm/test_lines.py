import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import lines as job

SPLIT = r"[^\x20\x09-\x0D]+"


def slow(text):
    words = re.findall(SPLIT, text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [s for s in (text or "").split("\n") if re.search(SPLIT, s)]
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
        n < 10 or 100 * len(again) > 20 * n,
    )


def test_statistics_match_brute_force(spark):
    rng = np.random.default_rng(0)
    parts = ["a", "b", "c", "🙂é", "\n", "\n", "  ", "\t", "#|", "\x0b", "\r\n", "\xa0", "x."]
    texts = [None, "", " \n ", "a b c d e a b c d e", *("".join(f"{p} " for p in rng.choice(parts, rng.integers(1, 60))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    for r in job.cleaned(docs).collect():
        assert tuple(r)[1:7] == slow(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)
    assert job.cleaned(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("line", "passes"),
    [
        ("The river was calm. Nobody spoke.", True),
        ("Short title", True),
        ("home | news | sport | weather |", False),
        ("Home Menu Log in", False),
        ("BUY!! NOW!! CHEAP!! GOODS!!", False),
        ("word*** goes%%% here&&& and### there", False),
        ("© 2024. All rights reserved.", False),
        ("one two three four five six seven eight nine ten eleven twelve", False),
        ("¿Dónde está? Ñandú corre.", True),
        ("The river was calm that day. " * 20 + "She had read the privacy policy.", True),
        ("The river was calm that day. " * 20 + "»Yes!!« »No!!« »Well!!«", True),
        ("All rights reserved. Privacy policy. " * 20, False),
    ],
)
def test_line_rules(spark, line, passes):
    assert spark.range(1).select(job.line_passes(F.lit(line))).first()[0] is passes


def test_documents_that_lose_too_much_are_rejected(spark):
    good = "The old bridge crossed a wide river, and people met there. "
    docs = spark.createDataFrame(
        [(1, f"{good}\nHome Menu"), (2, good + "\n" + "A | B | C | D | E | F | G | H | " * 3 + "I")], "doc_id long, text string"
    )
    assert {r.doc_id: (r.kept, r.text) for r in job.cleaned(docs).collect()} == {1: (True, good), 2: (False, good)}
