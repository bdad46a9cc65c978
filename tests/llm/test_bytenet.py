import numpy as np
from pyspark.sql import functions as F

from storelens.llm import bytenet as job


def test_chunks_cover_the_whole_text():
    for n in (0, 1, 255, 256, 257, 480, 481, 5000):
        text = bytes(i % 251 + 1 for i in range(n))
        got = job.chunks(text)
        joined = b"".join(bytes(c[: job.STEP]) for c in got[:-1]) + bytes(got[-1][: job.CHUNK])
        assert joined.rstrip(b"\0") == text


def test_gradient_matches_differences():
    texts = [job.chunks(t) for t in (b"abc def " * 80, b"", b"xyz!!")]
    labels = np.array([1, 0, 1], np.float32)
    net = job.ByteNet(1)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    starts = np.cumsum([0, *(len(t) for t in texts[:-1])])

    def loss():
        odds = net.combine(net.pooled(np.concatenate(texts)), starts)[0]
        return float(np.mean(np.log1p(np.exp(-odds)) + (1 - labels) * odds))

    rng = np.random.default_rng(0)
    for name, slope in net.gradient(texts, labels).items():
        flat, slope = net.weights[name].reshape(-1), slope.reshape(-1)
        for i in {*rng.integers(0, len(flat), 4), int(np.abs(slope).argmax())}:
            kept = flat[i]
            flat[i] = kept + 1e-6
            up = loss()
            flat[i] = kept - 1e-6
            down = loss()
            flat[i] = kept
            assert abs((up - down) / 2e-6 - slope[i]) < 1e-4, name


def test_held_out_accuracy_and_odd_rows(spark):
    """Good and bad texts are made up: plain words against shouted symbols."""
    rng = np.random.default_rng(2)
    words = ["river", "stone", "green", "walks", "under", "light"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words, rng.integers(30, 120)))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), "clash"))
    docs = spark.createDataFrame([*rows, (400, None, ""), (401, "", ""), (None, "x", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(5, None)], "doc_id long, quality int")
    got = job.quality_scores(docs, labels).collect()
    assert len(got) == 403 and all(0 <= r.score <= 1 for r in got)
    apart = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(apart) > 40 and np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in apart]) > 0.95
    assert job.quality_scores(docs.limit(0), labels.limit(0)).count() == 0
    assert job.quality_scores(docs, labels.limit(0)).where(F.col("score").isNull()).count() == 0
