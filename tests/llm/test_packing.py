import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from storelens.llm import packing as job
from storelens.llm.tokens import Encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    "", " ", "a", " a", "a ", "a  b", "it's o'clock\n\n x\t y \n", "x\x1c y\x85 z\xa0 w", "é ñandú ß 漢字 🙂 é",
    "1,234.5 + a_b  ...  end ", "a <|endoftext|> b", "word\n word\r\n  word", " a   b", "the the, the.\nThe",
]


def test_ids_equal_the_full_tokenizer():
    full = Tokenizer.from_file(FILE)
    texts = ODD_TEXTS + [a + " " + b for a in ODD_TEXTS for b in ODD_TEXTS]
    encode = Encoder(full.to_str()).encode
    for _ in range(2):  # the second pass finds its words remembered
        got = [np.frombuffer(x, "<u4").tolist() for x in encode(texts)]
        assert got == [full.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("shard_tokens", [60, 10**6])
def test_every_id_lies_in_one_piece(spark, shard_tokens):
    full, rng = Tokenizer.from_file(FILE), np.random.default_rng(0)
    texts = [*ODD_TEXTS, None, *(" ".join(rng.choice(["alpha", "beta", "x", "gamma."], n)) for n in rng.integers(1, 200, 40))]
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    rows = job.packed(docs, FILE, window=64, shard_tokens=shard_tokens).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        want = [*full.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
        assert {r.doc_tokens for r in own} == {len(want)}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in own]).tolist()
        assert [r.offset for r in own] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1].bit_count() == 1


def test_neighbours_share_words():
    rng = np.random.default_rng(1)
    documents = [rng.integers(100 * (i % 4), 100 * (i % 4) + 100, 30).astype("u4") for i in range(80)]
    index = job.Bm25Index(documents, np.ones(400), 30.0)
    order = list(job.related_order(index, np.full(80, 30), 120))
    assert sorted(order) == list(range(80))
    assert sum(a % 4 == b % 4 for a, b in zip(order, order[1:], strict=False)) >= 70


def test_related_documents_meet_from_anywhere(spark):
    rng = np.random.default_rng(3)
    # Made-up topics of ten words each, in turn, so that no two neighbours in storage are related.
    words = np.array([f"{a}{b}" for a in "river stone garden winter letter market silver harbour".split() for b in range(50)]).reshape(40, 10)
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[i % 40], 60))) for i in range(1600)], "doc_id long, text string")
    sequences = defaultdict(list)
    for r in job.packed(docs.repartition(8, "doc_id"), FILE, window=512, shard_tokens=6000).collect():
        sequences[r.sequence_id] += [r.doc_id % 40] * r.length
    alike = sum(max(map(own.count, set(own))) for own in sequences.values())
    assert alike > 0.85 * sum(map(len, sequences.values()))


def test_a_large_group_is_split(spark):
    docs = spark.createDataFrame([(i, "the same words again") for i in range(2000)], "doc_id long, text string")
    marks = job.landmarks(docs, FILE, 1, 1000)
    parts = job.sharded(job.stored(job.token_table(docs, FILE, 1, marks), "copies"), 1000)
    sizes = [n for n in parts.rdd.mapPartitions(lambda rows: [sum(len(r.ids) // 4 for r in rows)]).collect() if n]
    assert sum(sizes) == 10_000 and len(sizes) == 10 and max(sizes) < 2000


def test_scores_follow_the_formula():
    documents = [np.array(d, "u4") for d in ([0, 0, 1], [1, 2], [2, 2, 2, 2])]
    weights = np.array([1.0, 2.0, 3.0])
    term = lambda w, times, length: w * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * length / 3))
    got = job.Bm25Index(documents, weights, 3.0).scores(1)
    assert np.allclose(got, [term(2, 1, 3), term(2, 1, 2) + term(3, 1, 2), term(3, 4, 4)])


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = job.packed_digests(docs, FILE).collect()
    assert sum(r.length for r in rows) == 3 + 3 + 1
    assert zlib.crc32(np.array([1], "<u4").tobytes()) in {r.ids_crc32 for r in rows}
    assert job.packed_digests(docs.limit(0), FILE).count() == 0
