import random

import pytest

from storelens.llm import periodic as job


def slow_runs(words, min_words, min_periods):
    """Every period is tried at every place; of equal stretches the smallest period counts."""
    found, stretches = [], set()
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(min_words, min_periods * q) and (start, length) not in stretches:
                stretches.add((start, length))
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    """Made up for the test: few different words, often with a phrase repeated many times in the middle."""
    letters = rng.choice(["a", "ab", "abc", "abcdefgh"])
    words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
    if rng.random() < 0.6:
        phrase = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
        words[len(words) // 2 : len(words) // 2] = (phrase * 20)[: rng.randint(5, 70)]
    return words


def slow_text(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize(("min_words", "min_periods"), [(24, 3), (4, 2), (9, 3)])
def test_runs_equal_brute_force(spark, min_words, min_periods):
    rng = random.Random(min_words)
    texts = [made_up_words(rng) for _ in range(400)] + [["x"] * 5000, ["a", "b"] * 3000 + ["a"]]
    docs = spark.createDataFrame([(i, " ".join(w), "x") for i, w in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in job.periodic_runs(docs.repartition(3), min_words, min_periods).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(texts):
        # The slow search is too slow for the two long texts, whose runs are plain.
        whole = [(0, len(words), 1 if words[0] == "x" else 2)] if i >= 400 else None
        want = whole or slow_runs(words, min_words, min_periods)
        assert [tuple(run) for run in got[i].runs] == want, words
        assert got[i].text == slow_text(words, want) and got[i].n_words == len(words)


def test_lookups_in_small_parts_find_the_same_runs(spark, monkeypatch):
    rng = random.Random(0)
    docs = spark.createDataFrame([(i, " ".join(made_up_words(rng))) for i in range(100)], "doc_id long, text string")
    at_once = sorted(job.periodic_runs(docs).collect())
    monkeypatch.setattr(job, "LOOKUPS", 7)
    texts = [job.split_words(r.text) for r in docs.orderBy("doc_id").collect()]
    for row, words in zip(at_once, texts, strict=True):
        assert [tuple(run) for run in row.runs] == job.find_runs(job.number_words([words])[0], 24, 3)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "é\u00a0b " * 30), (4, "a"), (4, "a"), (5, "a b " * 200_000)]
    got = job.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, ""), (4, 1, 0, "a"), (4, 1, 0, "a")]
    want += [(5, 400_000, 1, "a b"), (None, 30, 1, "é\u00a0b")]
    assert sorted([(r.doc_id, r.n_words, len(r.runs), r.text) for r in got], key=str) == want
    assert job.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
