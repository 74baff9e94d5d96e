"""Sharding, mixing and running totals."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardbank.llm.mixing import document_mix, draw_slots, mix_sources, mixed_texts, permuted, target_sizes, with_size
from cardbank.llm.placement import running_totals
from cardbank.llm.sharding import assign_shards

from .conftest import SCHEMA, words


@pytest.fixture(scope="module")
def docs(spark, rng):
    """A third of the rows share one source; some have none."""
    sources = ["hot"] * 300 + [f"s{i % 9}" for i in range(500)] + [None] * 100
    texts = [words(rng, rng.randint(0, 90)) for _ in sources]
    return spark.createDataFrame(
        [(i, t, "en", s, len(t)) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def test_running_totals(spark, rng):
    rows = [(i, rng.choice("ab") if i % 5 else None, rng.random(), rng.randrange(9)) for i in range(500)]
    df = spark.createDataFrame(rows, "i long, g string, u double, n long")
    found = {r.i: (r.before, r.whole) for r in
             running_totals(df, "g", "u", ["i"], {"before": "n"}, {"whole": "n"}).collect()}
    for i, g, u, _ in rows:
        own = [(v, n) for _, h, v, n in rows if h == g]
        assert found[i] == (sum(n for v, n in own if v < u), sum(n for _, n in own))


def test_every_shard_matches_the_mixture(docs):
    rows = assign_shards(docs, shards=7).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    sizes = [len(own) for own in by_shard.values()]
    assert sorted(by_shard) == list(range(7)) and max(sizes) - min(sizes) <= 1 and sum(sizes) == 900
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    for source, n in Counter(r.source for r in rows).items():
        assert all(abs(sum(r.source == source for r in own) - n / 7) <= 2 for own in by_shard.values())


def test_shards_of_odd_rows(odd_docs, no_docs):
    found = assign_shards(odd_docs, shards=3)
    assert Counter(r.shard for r in found.collect()) == {0: 4, 1: 3, 2: 3}
    assert set(found.columns) == set(odd_docs.columns)
    assert assign_shards(no_docs).count() == 0


def test_targets_stop_at_twice_a_source():
    assert target_sizes([100, 100, 100, 0], [3, 1, 2, 3], 450) == pytest.approx([200, 250 / 3, 500 / 3, 0])
    assert target_sizes([10, 10], [1, 9], 30) == pytest.approx([10, 20])
    assert target_sizes([], [], 0) == []


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_permutation(spark, n):
    images = spark.range(n).select(F.expr(permuted("id", f"{n}L", "5")).alias("x")).collect()
    assert sorted(r.x for r in images) == list(range(n))
    assert n < 64 or sum(r.x == i for i, r in enumerate(images)) < n / 4


def test_mix_takes_what_each_source_should_give(docs):
    rows = mix_sources(with_size(docs)).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken <= 2 * r.size and r.size == len((r.text or "").split())
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, n in taken.items():
        assert abs(n - target[source]) <= 256


def test_short_sources_come_near_their_targets(spark, rng):
    texts = [(i, words(rng, 10), f"s{i % 50:02}") for i in range(500)]
    rows = mix_sources(with_size(spark.createDataFrame(texts, "doc_id long, text string, source string"))).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    assert len(taken) == 50 and all(abs(taken[r.source] - r.target) <= 1 for r in rows)


def test_output_shards_draw_the_mixture(spark):
    wanted = [90_000, 30_000, 0, 1, 60_000]
    rows = draw_slots(spark, wanted, 5).groupBy("number", "out_shard") \
        .agg(F.count("*").alias("n"), F.min("slot").alias("first"), F.max("slot").alias("last")).collect()
    for number, n in enumerate(wanted):
        own = sorted((r.first, r.last + 1, r.n) for r in rows if r.number == number)
        assert sum(r[2] for r in own) == n and all(end - first == k for first, end, k in own)
        assert [end for _, end, _ in own] == [first for first, _, _ in own[1:]] + [n] * (n > 0)
    hot = [r.n for r in rows if r.number == 0]
    assert len(hot) == 11 and len(set(hot)) > 1 and all(abs(n - 90_000 / 11) < 500 for n in hot)
    assert draw_slots(spark, [0, 0], 5).count() == draw_slots(spark, [], 5).count() == 0


def test_mix_of_a_folder_names_output_shards(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_mix(docs.sparkSession, str(tmp_path)).collect()
    assert len(rows) == docs.count() and all((r.taken > 0) == (r.out_shards == [0]) for r in rows)


def test_mixed_texts_hold_the_words_taken(docs):
    packed = with_size(docs.select(F.struct("*").alias("own"), "source", "text"))
    taken = {r.own.doc_id: (r.taken, r.text) for r in mix_sources(packed).collect()}
    used = Counter()
    found = mixed_texts(docs)
    assert found.columns == docs.columns
    for r in found.collect():
        used[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text) and set(r.text.split()) <= set(taken[r.doc_id][1].split())
        if len(r.text.split()) == len(taken[r.doc_id][1].split()):
            assert r.text == taken[r.doc_id][1]
    assert used == {i: n for i, (n, _) in taken.items() if n}


def test_mix_of_odd_rows(odd_docs, no_docs):
    rows = mix_sources(with_size(odd_docs.select("doc_id", "source", "text"))).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.taken == 0 for r in rows if not re.search(r"\S", r.text or ""))
    mixed = mixed_texts(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {r.size for r in mixed.collect()} == {"kept"}
    assert mixed_texts(no_docs).count() == 0
