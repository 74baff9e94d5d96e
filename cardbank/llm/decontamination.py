"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to words: runs of digits, letters a to z (A to Z lower-cased) and anything
beyond ASCII. Each run of ``WINDOW`` words of a benchmark item is a pattern; an item with fewer
words is one pattern. A document is scanned once, and matches are mapped back to its own text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
#: Benchmark text held by one automaton; larger benchmarks are scanned for in several blocks.
BLOCK_BYTES = 4 << 20

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if _WORD.match(bytes([c])) else 32 for c in range(256))
#: One item: its id, and its text.
Items = list[tuple[str | None, str]]


def normalised(text: str) -> str:
    """The words with single spaces around them; each UTF-8 byte is one character."""
    words = text.encode("utf-8", "surrogatepass").translate(_NORMAL).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else " "


def build_automaton(items: Items) -> ahocorasick.Automaton | None:
    """Patterns with the number of their words and the numbers of the items that hold them."""
    holders: dict[str, set[int]] = defaultdict(set)
    for number, (_, text) in enumerate(items):
        words = normalised(text).split(" ")[1:-1]
        for start in range(max(1, len(words) - WINDOW + 1) if words else 0):
            holders[f" {' '.join(words[start:start + WINDOW])} "].add(number)
    automaton = ahocorasick.Automaton()
    for pattern, numbers in holders.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(numbers)))
    automaton.make_automaton()
    return automaton if holders else None


@lru_cache(maxsize=2)
def _loaded(block: Broadcast) -> tuple[ahocorasick.Automaton | None, Items]:
    return build_automaton(block.value), block.value


def _matches(texts: list[str], blocks: list[Broadcast]) -> Iterator[tuple[int, int, int, list[str | None]]]:
    """Text number, end offset, number of words and item ids of every pattern in normalised texts.

    All texts are scanned for one block before the next is loaded.
    """
    for block in blocks:
        automaton, items = _loaded(block)
        for row, words in enumerate(texts if automaton else ()):
            for end, (length, numbers) in automaton.iter(words):
                yield row, end, length, [items[i][0] for i in numbers]


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as code-point offsets of the original text."""
    data = text.encode("utf-8", "surrogatepass")
    points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    at = np.array([m.span() for m in _WORD.finditer(data)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"start": int(points[at[a][0]]) - 1, "end": int(points[at[b - 1][1] - 1])}
            for a, b in zip(edges[::2], edges[1::2])]


def _scan(blocks: list[Broadcast]) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            normal = [normalised(text) for text in texts]
            hits: dict[int, np.ndarray] = {}
            gaps: dict[int, np.ndarray] = {}
            found: dict[int, set[str | None]] = defaultdict(set)
            for row, end, length, items in _matches(normal, blocks):
                if row not in hits:
                    hits[row] = np.zeros(normal[row].count(" ") - 1, bool)
                    gaps[row] = np.flatnonzero(np.frombuffer(normal[row].encode("latin-1"), np.uint8) == 32)
                last = int(np.searchsorted(gaps[row], end))
                hits[row][last - length:last] = True
                found[row].update(items)
            rows = [(words.count(" ") - 1, int(hits[i].sum()), sorted(found[i] - {None}), _spans(text, hits[i]))
                    if i in hits else (words.count(" ") - 1, 0, [], [])
                    for i, (text, words) in enumerate(zip(texts, normal))]
            n_words, n_hit, items, spans = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(items, pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_words", "n_hit", "items", "spans"])
    return scan


def _blocks(benchmark: DataFrame) -> list[Broadcast]:
    """The benchmark in broadcast blocks of about ``BLOCK_BYTES``, gathered one at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // BLOCK_BYTES)
    return [benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in items.where(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()])
        for block in range(count)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``(doc_id, n_words, n_hit, items, spans)``.

    ``n_hit`` counts words inside any occurrence of a pattern, ``items`` lists
    the ids of the items that occur, as sorted text, and ``spans`` gives the
    hit passages as offsets of the original text. Null texts have no words and
    items without words no patterns; an item with a null id marks words but is
    not listed. ``benchmark`` has ``item_id`` and ``text``; other columns of
    both are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan(_blocks(benchmark)), f"doc_id {kind}, n_words long, n_hit long, items array<string>, "
                       "spans array<struct<start long, end long>>")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage. Null texts hold none."""
    blocks = _blocks(benchmark)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        left = {i: normalised(text or "") for i, text in enumerate(texts)}
        for block in blocks:
            numbers = list(left)
            for row in {row for row, *_ in _matches(list(left.values()), [block])}:
                del left[numbers[row]]
        return pd.Series([i in left for i in range(len(texts))], dtype="bool")
    return docs.where(clean("text"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = find_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                                    spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
