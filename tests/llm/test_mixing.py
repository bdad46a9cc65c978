from collections import defaultdict

import numpy as np
import pytest

from storelens.llm import mixing as job


def slow_targets(sizes):
    """Share by weight, cap, share the excess anew until nothing is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    free, total, out = set(order), float(sum(sizes.values())), {}
    while free:
        level = (total - sum(out.values())) / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * sizes[s]}
        out |= {s: 3.0 * sizes[s] for s in full}
        free -= full
        if not full:
            return out | {s: level * weight[s] for s in free}
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_sources_meet_their_targets(spark, seed):
    rng = np.random.default_rng(seed)
    names = [None, "", "a", "b", "B", "é", "tiny", "huge"]
    rows = []
    for i in range(1500):
        name = names[7] if i % 3 == 0 else names[rng.integers(6)] if i % 50 else "tiny"
        rows.append((i, " w" * int(rng.pareto(1.5) * 30 + rng.integers(3)), name, -1))
    rows += [(2000, None, "a", 0), (2001, "", "empty", 0), (2002, "x", "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)
    got = {r.doc_id: r for r in job.mixed(docs).collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, text, source, _ in rows:
        n = len((text or "").split())
        assert got[i].size == n and got[i].taken == n * got[i].copies <= 3 * n
        sizes[source] += n
        taken[source] += got[i].taken
        largest[source] = max(largest[source], n)
    for source, target in slow_targets(sizes).items():
        row = next(got[i] for i, _, s, _ in rows if s == source)
        assert row.source_size == sizes[source] and row.target == pytest.approx(target)
        assert abs(taken[source] - target) <= max(1, largest[source] / 2), source
    again = {r.doc_id: r.copies for r in job.mixed(docs.repartition(3)).collect()}
    assert again == {i: r.copies for i, r in got.items()}


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "c", None)], "doc_id long, text string, source string")
    assert job.mixed(docs).count() == 3
    assert job.mixed(docs.limit(0)).count() == 0
