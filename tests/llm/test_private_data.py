import hashlib
import re

import numpy as np

from storelens.llm import private_data as job

# All addresses and numbers in this file are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def slow_strict(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if fine:
                out.append((kind, m.start(), m.end()))
    return out


def test_strict_spans_match_the_plain_patterns():
    rng = np.random.default_rng(0)
    parts = ["a", "b.c", "@", "%", "1", "255", "256", ".", " ", "-", "+", "(", ")", "é", "\n", "4111 1111", "1111-1111", "007", "5105105105105100"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        assert job.strict_spans(text) == slow_strict(text), text
        found += len(slow_strict(text))
    assert found > 2000


def test_very_long_texts_take_linear_time():
    crowded = "me@x.org 10.0.0.1 " * 50_000
    assert len(job.strict_spans(crowded)) == 100_000
    assert job.SpanModel(None, {"card": 0.5}).added(crowded, job.strict_spans(crowded)) == []
    assert job.strict_spans("7" * 300_000 + "." + "a@" * 100_000) == []


def made_up(rng, i):
    """A sentence that may hold an address or number, sometimes in unusual spelling."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    kinds = [
        f"mail to ana{i}@mail.example.com now", f"call +1 (555) {digits(3)}-{digits(4)} now", f"host 10.2.{i % 250}.7 is up",
        f"order id={digits(9)} shipped", f"version 2.{digits(3)}.{digits(6)} is out", "nothing to see here",
    ]
    return "Some words first. " + kinds[i % 6]


def test_trees_add_unusual_spellings_only():
    rng = np.random.default_rng(1)
    model = job.fit_spans([made_up(rng, i) for i in range(3000)])
    for text in ("nothing to see here", "order id=123456789 shipped", "version 2.123.654321 is out"):
        assert model.added(text, []) == []
    text = "mail to ben77(at)mail.example.com now"
    assert model.trees is not None and job.proposals(text) == [("email", 8, 33)]


def test_unusual_spellings_are_added_however_common():
    rng = np.random.default_rng(2)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    # Loose spellings are as common in the sample as strict ones.
    loose = lambda i: [f"mail to eva{i} (at) mail.example.com now", f"call (555) {digits(3)}-{digits(4)} now"][i % 2]
    texts = [made_up(rng, i // 2) if i % 2 else f"Some words first. {loose(i // 2)}" for i in range(3000)]
    model = job.fit_spans(texts)
    for i in range(3000, 3200):
        text = made_up(rng, i)
        assert model.added(text, job.strict_spans(text)) == []
        for kind, start, end in job.strict_spans(text):
            for own in job.loose_spellings(kind, text[start:end]):
                changed = text[:start] + own + text[end:]
                if not job.strict_spans(changed):
                    assert model.added(changed, []) == [(kind, start, start + len(own))], changed
    text = "mail to ben77 (at) mail.example.com. Thanks"
    assert [text[a:b] for _, a, b in model.added(text, [])] == ["ben77 (at) mail.example.com"]


def test_report_and_redaction(spark):
    rows = [(1, "é x.y@ex.org and +1 555 123 4567.", 3), (2, None, None), (3, "", 1), (None, "plain", 2), (1, "1.2.3.4", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, all_spans int")
    got = {(r.doc_id, r.text): [tuple(s) for s in r.strict_spans] for r in job.private_spans(docs).collect()}
    assert got == {(i, t): slow_strict(t or "") for i, t, _ in rows}
    clean = job.redacted(docs.drop("all_spans"))
    assert {r.text for r in clean.collect()} == {"é <email> and <phone>.", None, "", "plain", "<ip>"}
    assert job.private_spans(docs.limit(0)).count() == 0


def test_report_counts_and_digest(spark):
    text = "x.y@ex.org 10.0.0.1 b@c.de +1 555 123 4567, 5105 1051 0510 5100"
    rows = [(1, text), (2, None)]
    got = {r.doc_id: r for r in job.span_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in slow_strict(text))
    assert tuple(got[1])[1:] == (2, 1, 1, 1, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert tuple(got[2])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
