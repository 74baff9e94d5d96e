"""Periodic runs against a search through all periods, and texts cut down to one copy."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow as pa

from cardbank.llm.periodic_runs import LEAST_WORDS, collapse, find_periodic_runs, find_runs, run_digests


def brute_force(words):
    """All runs as ``(start, end, period)``, from the longest repeating stretch at every place and period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(LEAST_WORDS, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e, q) for (s, e), q in found.items())


def made_up_texts(rng):
    """Random words from small vocabularies with repeated parts, nested ones too."""
    for size in (1, 2, 3, 8, 40):
        for _ in range(60):
            words = rng.choices([f"w{i}" for i in range(size)], k=rng.randrange(80))
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(words) + 1)
                part = words[at:at + rng.randrange(1, 20)]
                words[at:at] = part * rng.randrange(1, 5) + part[:rng.randrange(len(part) + 1)]
            yield " ".join(words)


def test_runs_equal_brute_force():
    texts = [*made_up_texts(random.Random(8)), None, "", " \n"]
    split, runs = find_runs(pa.array(texts))
    assert sum(map(len, runs)) > 100
    for text, words, own in zip(texts, split, runs):
        expected = brute_force((text or "").split())
        assert list(map(tuple, own.tolist())) == expected
        dropped = {i for s, e, q in expected for i in range(s + q, e)}
        assert collapse(words, own) == " ".join(w for i, w in enumerate((text or "").split()) if i not in dropped)


def test_very_long_runs():
    period = [str(i) for i in range(30_000)]
    _, runs = find_runs(pa.array([" ".join(["a"] * 50_000), " ".join(period * 2 + period[:5])]))
    assert [own.tolist() for own in runs] == [[[0, 50_000, 1]], [[0, 60_005, 30_000]]]


def test_only_some_characters_part_words():
    text = "a b\x1fc " * 12
    assert find_runs(pa.array([text]))[1][0].tolist() == [[0, 12, 1]]


def test_odd_rows_and_digests(spark, odd_docs, no_docs):
    assert find_periodic_runs(odd_docs).count() == odd_docs.count()
    assert run_digests(no_docs).count() == 0
    text = "x y z " * 5 + "end " + "q " * 15 + "r " * 15
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = sorted(run_digests(docs).collect())
    lines = "0,15,3\n16,15,1\n31,15,1\n"
    assert tuple(one) == (1, 3, 0, 15, 3, 5000, sha256(lines.encode()).hexdigest(), sha256(b"x y z end q r").hexdigest())
    assert tuple(none) == (2, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
