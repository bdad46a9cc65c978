from collections import Counter

import numpy as np

from storelens.llm import repeats as job


def brute(texts, window):
    docs = [[w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w] for t in texts]
    seen = Counter(tuple(d[i : i + window]) for d in docs for i in range(len(d) - window + 1))
    out = []
    for d in docs:
        gone = {i + j for i in range(len(d) - window + 1) if seen[tuple(d[i : i + window])] > 1 for j in range(window)}
        out.append((len(d), len(gone), " ".join(w for i, w in enumerate(d) if i not in gone)))
    return out


def test_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}é" for i in range(60)]
    text = lambda n: " ".join(rng.choice(words, n))
    shared = [text(n) for n in (9, 10, 11, 40)]
    texts = [None, "", " \t", text(5), shared[3], shared[3], "same " * 40, text(50) + "\xa0x\n" + text(20)]
    for _ in range(60):
        texts.append("  ".join([text(rng.integers(0, 30)), shared[rng.integers(4)], text(rng.integers(0, 30))]))
    texts.append(shared[3][7:] + "\n" + shared[3])
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, codes int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in job.without_repeats(docs, window=10).collect()}
    assert got == dict(enumerate(brute(texts, 10)))


def test_repeated_ids_nulls_and_empty(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a b"), (2, "c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in job.without_repeats(docs).collect())
    assert got == [(0, 2, 0), (1, 40, 40), (1, 40, 40), (2, 1, 0)]
    assert job.without_repeats(docs.limit(0)).count() == 0


def test_equal_windows_elect_the_same_phrase():
    rng = np.random.default_rng(6)
    shared = rng.integers(0, 9, 35).astype(np.uint64)
    places = set()
    for _ in range(50):
        before = rng.integers(0, 9, rng.integers(0, 50)).astype(np.uint64)
        codes = np.concatenate([before, shared, rng.integers(0, 9, 20).astype(np.uint64)])
        places.add(int(job.elected(codes, 35)[len(before)]) - len(before))
    assert len(places) == 1
