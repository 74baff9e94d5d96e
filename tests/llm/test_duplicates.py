"""Exact and near duplicates, links and components, against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cardbank.llm import near_duplicates
from cardbank.llm.components import connected_components
from cardbank.llm.exact_duplicates import exact_duplicates
from cardbank.llm.near_duplicates import COORDINATES, drop_near_duplicates, links_within, near_duplicate_groups
from cardbank.llm.shingles import shingle_sets, signatures

from .conftest import SCHEMA, words


def plain_shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def close(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


@pytest.fixture(scope="module")
def families(rng):
    """Originals with copies whose share of changed words ranges from none to a half."""
    texts = {}
    for _ in range(12):
        original = words(rng, rng.randint(3, 120)).split()
        for _ in range(rng.choice((1, 2, 5, 30))):
            rate = rng.choice((0, 0.01, 0.03, 0.05, 0.1, 0.5))
            copy = [words(rng, 1) if rng.random() < rate else w for w in original]
            texts[len(texts)] = " ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy)
    return texts


def test_shingles_match_plain_sets():
    texts = ["A b\tC d e F g", "a B c d e f G", "a b", "a  b", "", None, " \n", "é É ü", "a b a b a b a b a b"]
    sets = shingle_sets(pa.array(texts))
    for i, a in enumerate(texts):
        assert len(sets[i]) == len(plain_shingles(a))
        for j, b in enumerate(texts):
            assert len(np.intersect1d(sets[i], sets[j])) == len(plain_shingles(a) & plain_shingles(b))


def test_links_give_exact_components(families):
    sets = {k: plain_shingles(t) for k, t in families.items()}
    want = components(sets, [(a, b) for a in sets for b in sets if a < b and close(sets[a], sets[b])])
    hashed = shingle_sets(pa.array(list(families.values())))
    for start in (0, len(hashed) - 1):
        assert components(sets, links_within(hashed, signatures(hashed, COORDINATES), start)) == want


def test_near_duplicates_match_brute_force(spark, families):
    docs = spark.createDataFrame([(k, t, "en", "a", len(t)) for k, t in families.items()], SCHEMA)
    sets = {k: plain_shingles(t) for k, t in families.items()}
    want = components(sets, [(a, b) for a in sets for b in sets if a < b and close(sets[a], sets[b])])
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(s) for k, s in sets.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_large_families_are_compared_in_blocks(spark, families, monkeypatch):
    """Small blocks give the same groups, for classes that a hub reaches and for those it doesn't."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 256)
    steps, compare = [], near_duplicates._compare_blocks
    monkeypatch.setattr(near_duplicates, "_compare_blocks", lambda *tables: steps.append(1) or compare(*tables))
    shared = " ".join(families[max(families, key=lambda k: len(families[k]))].split()[:60])
    texts = {**families, **{1000 + k: f"{shared} {t}" for k, t in families.items()}}
    docs = spark.createDataFrame([(k, t, "en", "a", len(t)) for k, t in texts.items()], SCHEMA)
    sets = {k: plain_shingles(t) for k, t in texts.items()}
    want = components(sets, [(a, b) for a in sets for b in sets if a < b and close(sets[a], sets[b])])
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == want
    assert len(steps) == 2


def test_texts_are_read_twice_however_many_blocks_meet(spark, families, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 256)
    shared = " ".join(max(families.values(), key=len).split()[:60])
    texts = [*families.values(), *[f"{shared} {t}" for t in families.values()]]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    docs = spark.createDataFrame([(k, t, "en", "a", len(t)) for k, t in enumerate(texts)], SCHEMA) \
        .mapInArrow(counted, SCHEMA)
    assert near_duplicate_groups(docs).count() == len(texts)
    assert read.value == 2 * len(texts)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert [r.component_id for r in rows if r.n_shingles == 0] == [r.doc_id for r in rows if r.n_shingles == 0]
    assert {(r.doc_id, r.component_id) for r in rows if r.n_shingles} == {
        (None, 4), (4, 4), (5, 5), (6, 5), (7, 7)}
    kept = drop_near_duplicates(odd_docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 4, 5, 7] and kept.columns == odd_docs.columns
    assert near_duplicate_groups(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_connected_components_of_chains_and_stars(spark, rng):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)] + [(139, 60), (7, 7), (None, 3)]
    random_links = [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    links = chain + star + random_links
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = components({n for pair in real for n in pair}, real)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(found) == len(want) and {r.node: r.root for r in found} == want


def test_exact_duplicates(spark, odd_docs, no_docs):
    texts = ["hot"] * 300 + ["warm"] * 20 + [None, "", "é"] + [f"text {i}" for i in range(50)]
    docs = spark.createDataFrame([(i // 2, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    for table in (docs, odd_docs):
        groups = defaultdict(list)
        for r in table.collect():
            groups[hashlib.sha256((r.text or "").encode()).hexdigest()].append(r.doc_id)
        rows = exact_duplicates(table).collect()
        assert len(rows) == table.count()
        for digest, ids in groups.items():
            own = [r for r in rows if r.text_sha256 == digest]
            best = max((i for i in ids if i is not None), default=None)
            assert {(r.keep_id, r.group_size) for r in own} == {(best, len(ids))}
            assert [r.doc_id for r in own if r.kept] == [best]
            assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in own)
    assert exact_duplicates(no_docs).count() == 0
