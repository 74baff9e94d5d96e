"""Decontamination, toxicity, personal data, page text, URL rules and chat formatting.

All texts, addresses, numbers and conversations are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardbank.llm import decontamination, html_text, toxicity
from cardbank.llm.chat import PARTS, conversation_digests, format_conversations, read_conversations, text_parts
from cardbank.llm.decontamination import build_automaton, drop_contaminated, find_benchmark_passages
from cardbank.llm.url_filter import filter_urls

from .conftest import SCHEMA, words


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_benchmark_passages_match_brute_force(spark, rng, odd_docs, no_docs):
    items = [(i, words(rng, n)) for i, n in enumerate((25, 10, 4, 12, 1))] + [(5, None), (6, "?!"), (None, "né é")]
    texts = [words(rng, 30), items[0][1].upper(), "x " + items[0][1][12:85].replace(" ", ", ") + " y", items[2][1],
             f"{items[2][1]} née {items[4][1]}", "a NÉ, é b", "né é", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in find_benchmark_passages(docs, benchmark).collect():
        own, hit, found = plain_words(texts[r.doc_id]), set(), set()
        for item, text in items:
            w = plain_words(text)
            for window in {tuple(w[k:k + 10]) for k in range(max(1, len(w) - 9))} if w else ():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r.items) == (len(own), len(hit), sorted(found - {"None"}))
        spans = [texts[r.doc_id][s.start:s.end] for s in r.spans]
        assert [w for s in spans for w in plain_words(s)] == [own[k] for k in sorted(hit)]
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {0, 5, 7, 8}
    assert find_benchmark_passages(odd_docs, benchmark).count() == odd_docs.count()
    assert find_benchmark_passages(no_docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_each_benchmark_block_is_loaded_once_for_many_texts(monkeypatch):
    class Block:
        def __init__(self, item):
            self.value = [item]
    built = []
    monkeypatch.setattr(decontamination, "build_automaton", lambda items: built.append(items) or build_automaton(items))
    blocks = [Block((str(i), f"passage {i}")) for i in range(4)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(8)), "text": [f"a passage {i % 5} b" for i in range(8)]})
    found = next(decontamination._scan(blocks)(iter([batch])))
    assert found.column("items").to_pylist() == [[str(i % 5)] if i % 5 < 4 else [] for i in range(8)]
    assert len(built) == len(blocks)


@pytest.fixture(scope="module")
def labelled(spark, rng):
    rows, labels = [], []
    for i in range(400):
        own = words(rng, 40).split() + ["the", "weather", "scoundrel" if i % 5 == 0 else "report"]
        rng.shuffle(own)
        rows.append((i, " ".join(own), "en", "a", 0))
        labels.append((i, 1, int(i % 5 == 0)))
    return (spark.createDataFrame(rows, SCHEMA),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.fixture(scope="module")
def scorer(labelled):
    return toxicity.fit_scorer(*labelled)


def test_labels_of_absent_documents_change_nothing(spark, labelled, scorer):
    docs, labels = labelled
    absent = spark.range(1000, 81_000).selectExpr("id as doc_id", "1 as quality", "cast(id % 2 as int) as toxic")
    found = toxicity.fit_scorer(docs, labels.unionByName(absent))
    assert found.weights == scorer.weights
    assert np.allclose((found.bias, found.slope), (scorer.bias, scorer.slope))


def test_disguised_words_are_restored(scorer):
    for disguised in ("sc0undrel", "$coundre1", "scounnnndrel", "sc-oun-drel", "5c0undr3l"):
        assert toxicity.plain_word(disguised, scorer.model) == "scoundrel"
    assert toxicity.plain_word("(weather)!!", scorer.model) == "weather"
    assert toxicity.plain_word("s c o u n d r e l", scorer.model) == "scoundrel"


def test_doubled_letters_are_merged_or_kept(scorer):
    """All disguises are made up for the test."""
    texts = ["scounndrel", "sscoundrel", "a scoundreel"]
    assert [text for text, e in zip(texts, scorer.evidence(texts)) if scorer.score(e) < 0.5] == []
    assert "zogg" in toxicity.readings("zogg", scorer.model)


def test_spaced_and_cut_words_are_restored(scorer):
    """All disguises are made up for the test."""
    texts = ["you s c o u n d r e l you", "such a s c o u n d r e l", "I s c o u n d r e l", "$ c o u n d r e l",
             "s  c  o  u  n  d  r  e  l", "s.c.o.u.n.d.r.e.l", "a.s.c.o.u.n.d.r.e.l", "sco und rel"]
    assert [text for text, e in zip(texts, scorer.evidence(texts)) if scorer.score(e) < 0.5] == []
    assert "zog" in toxicity.readings("z o g", scorer.model)
    assert {"the", "zog"} <= set(toxicity.readings("the zog", scorer.model))


def test_toxicity_of_new_and_odd_texts(spark, scorer, odd_docs, no_docs):
    texts = ["a report on the weather", "what a scoundrel", "what a 5c0undr3l", "s.c.o.u.n.d.r.e.l", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, scorer).collect()}
    assert [scores[i] >= 0.5 for i in range(6)] == [False, True, True, True, False, False]
    assert toxicity.score_toxicity(odd_docs, scorer).where("toxicity between 0 and 1").count() == odd_docs.count()
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(odd_docs, no_labels).count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, no_labels).count() == 0


def test_short_words_and_late_differences_count(spark, rng):
    toxic, clean = ["zog", "contemptuous"], ["zig", "contemplative"]
    rows = [(i, f"{words(rng, 20)} {' '.join(toxic[i % 2:][:1] if i % 4 < 2 else clean)} {words(rng, 20)}", "en", "a", 0)
            for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = toxicity.fit_scorer(docs, docs.selectExpr("doc_id", "cast(doc_id % 4 < 2 as int) as toxic"))
    scores = [found.score(e) for e in found.evidence([*toxic, *clean])]
    assert [s >= 0.5 for s in scores] == [True, True, False, False]


def test_page_text_on_held_out_layouts(spark):
    rng, right, total = random.Random(77), 0, 0
    model = html_text.train()
    for _ in range(150):
        page, labels = html_text.generated_page(rng)
        blocks = html_text.text_blocks(page)
        assert len(blocks) == len(labels)
        want = [text for (_, text, _), main in zip(blocks, labels) if main]
        found = html_text.main_texts([page], model)[0].splitlines()
        right += len(set(want) & set(found))
        total += len(set(want) | set(found))
    assert right / total > 0.97


@pytest.mark.parametrize("tag", ["section", "main", "article", "table", "ol", "pre", "blockquote", "div"])
def test_blocks_after_an_open_paragraph_stand_by_themselves(tag):
    first, second = html_text.text_blocks(f"<p class=notice>We use cookies<{tag} class=entry>Text</{tag}>")
    assert "notice" in first[0] and "notice" not in second[0]


def test_forms_inside_an_article_are_left_out():
    article = "<article><p>One</p><form><p>Your email</p></form><p>Two</p></article>"
    for page in (article, f"<form>{article}</form>"):
        assert [text for _, text, _ in html_text.text_blocks(page)] == ["One", "Two"]


def test_page_text_of_odd_pages(spark):
    html = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree\n four"
            "<p>Five</p><script>var x = '<p>no</p>'</script></article><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", html), (1, None, None), (None, "u", ""), (2, "u", "<p"), (3, "u", "<a>" * 9999)],
                                  "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = html_text.extract_main_text(pages)
    texts = [r.text for r in found.collect()]
    assert texts[0] == "A & B\nOne two three four\nFive" and texts[1:] == ["", "", "", ""]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_head_without_end_hides_no_text():
    head, body = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript>", "<h1>A</h1><p>One two"
    closed = html_text.text_blocks(f"{head}</head><body>{body}")
    assert [text for _, text, _ in closed] == ["A", "One two"]
    assert html_text.text_blocks(f"{head}\n<body>{body}") == closed
    assert [text for _, text, _ in html_text.text_blocks(head + body)] == ["A", "One two"]
    assert [text for _, text, _ in html_text.text_blocks(f"{head} Bare {body}")] == ["Bare", "A", "One two"]


def test_url_rules(spark):
    urls = {"http://Example.NET/en/1?x": ("example.net", "/en/1", "example.net/en/", "allow"),
            "https://a.example.net/fr/": ("a.example.net", "/fr/", "net/", "block"),
            "https://a.example.net": ("a.example.net", "", None, "allow"),
            "x://example.com/de/#/de/": ("example.com", "/de/", "example.com/de/", "block"),
            "x://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
            "x://q.org?/fr/": ("q.org", "", None, "allow"), "x://q.org/fr/2": ("q.org", "/fr/2", "org/fr/", "allow"),
            "no scheme.net/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = filter_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())
    assert filter_urls(pages.limit(0)).count() == 0


def test_conversations_read_back_exactly(spark):
    texts = ["a </turn>\n<turn assistant>", "&lt; &amp;lt; < >", "", None, "é\r\n\\ <image 1>", "x" * 100_000]
    rows = [(i % 3 if i < 5 else None, i, r, t) for i, t in enumerate(texts)
            for r in [["user", "assistant", None, "a>b&"][i % 4]]] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string") \
        .withColumn("formatted", F.lit("clash"))
    parts = turns.withColumn("parts", text_parts(F.col("text")))
    found = {r.conv_id: r for r in read_conversations(format_conversations(parts)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])
        assert [(t.role, t.text) for t in found[conv].turns] == [(r[2] or "", r[3] or "") for r in own]
        assert found[conv].learned == "".join(r[3] or "" for r in own if r[2] == "assistant")
    assert conversation_digests(turns).count() == len(found)
    assert conversation_digests(turns.limit(0)).count() == 0


def test_attachments_are_numbered_across_turns(spark):
    image, audio = ("image", None, "a.png", 2), ("audio", None, "b.wav", 10)
    rows = [(1, 0, "user", [("text", "see <", None, None), image, image]), (1, 1, "assistant", None),
            (1, 2, "user", [audio, ("text", None, None, None)])]
    r = format_conversations(spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {PARTS}")).first()
    assert r.formatted == ("<turn user>see &lt;<image 1><image 2></turn>\n<turn assistant></turn>\n"
                           "<turn user><audio 3></turn>\n")
    assert [(a.number, a.kind, a.uri, a.tokens) for a in r.attachments] == [
        (1, "image", "a.png", 512), (2, "image", "a.png", 512), (3, "audio", "b.wav", 250)]
    assert r.attachment_tokens == 1274 and np.isclose(len(r.loss), 1)
