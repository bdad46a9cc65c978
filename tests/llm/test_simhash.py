import numpy as np
import pytest
import xxhash

from storelens.llm import simhash as job


def slow_fingerprint(text):
    """Bit by bit, as the definition reads."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(bits):
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


TEXTS = [None, "", " \n", "One", "two words", "a b c", "A B c", "é É ß\x0bx y z \x85 w", "a b c d " * 300]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_follows_its_definition(text):
    assert job.simhash(text) % 2**64 == slow_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(TEXTS)
    for _ in range(25):
        base = list(rng.choice(words, 150))
        for _ in range(6):
            base[rng.integers(150)] = str(rng.choice(words))
            texts.append(" ".join(base))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in job.near_duplicate_groups(docs).collect()}
    bits = [slow_fingerprint(t) for t in texts]
    assert found == {i: (f"{b:016x}", g) for i, (b, g) in enumerate(zip(bits, slow_groups(bits), strict=True))}
    assert len(set(slow_groups(bits))) < len(set(bits))


def test_tally_counts_bytes_in_place_and_filters_pairs():
    rng = np.random.default_rng(7)
    a = rng.integers(-(2**63), 2**63, 500)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 9), replace=False)) for _ in a]
    b = a ^ np.array(flips, np.int64)
    slow = [sum(x == y for x, y in zip(int(p).to_bytes(8, signed=True), int(q).to_bytes(8, signed=True))) for p, q in zip(a, b)]
    assert job.shared_bytes(a, b).tolist() == slow
    assert job._linked(a, b, 3).tolist() == [f.bit_count() <= 3 for f in flips]


def test_links_join_the_same_groups_as_all_pairs(spark):
    rng = np.random.default_rng(5)
    bits = set()
    for centre in rng.integers(0, 2**63, 20):
        for _ in range(30):
            bits.add(int(centre) ^ sum(1 << int(b) for b in set(rng.integers(0, 63, 4))))
    bits = sorted(bits)
    links = job.fingerprint_links(spark.createDataFrame([(b,) for b in bits], "bits long")).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    roots = {r.node: r.root for r in job.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert [roots.get(b, b) for b in bits] == [bits[g] for g in slow_groups(bits)]


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert job.near_duplicate_groups(empty).count() == 0
    docs = spark.createDataFrame([(4, "x y z"), (4, "x y z"), (2, "x y z"), (None, "x y z")], "doc_id long, text string")
    assert sorted(r.component_id for r in job.near_duplicate_groups(docs).collect()) == [2] * 4
