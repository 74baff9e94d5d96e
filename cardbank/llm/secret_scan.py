"""Secrets in texts: exact rules, and tests of randomness for keys that no rule knows.

The rules find assignments to names like ``password``, cloud access keys and long hexadecimal
digests. Other stretches of key characters go through two questions.

Does it look random? The smallest alphabet that holds its characters is taken as its encoding. Three
tests compare it with a string drawn evenly from that alphabet: chi-squared over the symbols, the
number of runs of digits, capitals and small letters, and the correlation of neighbouring symbols.
Words, names in camel case, paths and dates fail at least one.

Could plain writing look like this? The chance that it holds so few equal symbols, changes so often
between digits, capitals and small letters, and, for hexadecimal strings, has no letter after f,
falls with its length, so short strings need clearer signs. Over all stretches of a text the chances
are held against a false-discovery rate (Benjamini and Hochberg), so that long texts with many names
and codes raise no more alarms.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import comb, erfc, exp, factorial, log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order that spans of equal start are listed in; ``random`` is found by the tests.
KINDS = ("assign", "access", "hex", "random")
Span = tuple[int, int, str]

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
#: Shorter strings cannot be told from plain writing.
LEAST_LENGTH = 16
_STRETCH = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}+")

_DIGITS, _CAPITALS, _SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets of common encodings, smallest first. Digits alone are numbers, not keys.
ENCODINGS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _CAPITALS + "234567", _DIGITS + _SMALL, _DIGITS + _CAPITALS,
             _DIGITS + _CAPITALS + _SMALL, _CAPITALS + _SMALL + _DIGITS + "+/", _CAPITALS + _SMALL + _DIGITS + "-_")
#: Standard deviations that a random string may lie off in each test: one in 370 does by chance.
TOLERANCE = 3.0
#: Chance that two letters of plain writing are equal, and that three are.
EQUAL_PAIRS, EQUAL_TRIPLES = 0.067, 0.0063
#: How often neighbours in names and paths change between digits, capitals, small letters and signs.
PLAIN_CHANGES = 0.15
#: Beyond this length a normal distribution stands for the binomial one.
EXACT_LENGTH = 500
#: Share of the letters a to f in plain writing.
HEX_LETTERS = 0.31
#: Share of false finds that is accepted.
FALSE_DISCOVERIES = 0.001


def _group(char: str) -> int:
    return 0 if char in _DIGITS else 1 if char in _CAPITALS else 2 if char in _SMALL else 3


def _changes(text: str) -> int:
    """How often neighbours belong to different groups, one less than the number of runs."""
    return sum(_group(a) != _group(b) for a, b in zip(text, text[1:]))


def _equal_pairs(text: str) -> int:
    return sum(comb(text.count(c), 2) for c in set(text))


def looks_random(text: str, alphabet: str) -> bool:
    """Whether ``text`` passes as a string drawn evenly from ``alphabet`` in all three tests."""
    n, k = len(text), len(alphabet)
    chi_squared = k / n * (2 * _equal_pairs(text) + n) - n
    even = (chi_squared - (k - 1)) / sqrt(2 * (k - 1) * (1 - 1 / n))

    shares = [sum(_group(c) == g for c in alphabet) / k for g in range(4)]
    change = 1 - sum(s ** 2 for s in shares)
    twice = sum(s * (1 - s) ** 2 for s in shares)
    spread = (n - 1) * change * (1 - change) + 2 * (n - 2) * (twice - change ** 2)
    runs = (_changes(text) - (n - 1) * change) / sqrt(spread)

    places = [alphabet.index(c) for c in text]
    mean = sum(places) / n
    variance = sum((p - mean) ** 2 for p in places)
    products = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:]))
    serial = (products / variance + 1 / n) * sqrt(n) if variance else TOLERANCE + 1
    return max(abs(even), abs(runs), abs(serial)) <= TOLERANCE


def chance_in_writing(text: str, alphabet: str) -> float:
    """How likely plain writing of this length looks as much like a string over ``alphabet``."""
    n, changes, c = len(text), _changes(text), PLAIN_CHANGES
    pairs = comb(n, 2)
    spread = pairs * EQUAL_PAIRS * (1 - EQUAL_PAIRS) + 6 * comb(n, 3) * (EQUAL_TRIPLES - EQUAL_PAIRS ** 2)
    chances = [erfc((pairs * EQUAL_PAIRS - _equal_pairs(text)) / sqrt(2 * spread)) / 2]
    if n <= EXACT_LENGTH:
        chances.append(sum(comb(n - 1, i) * c ** i * (1 - c) ** (n - 1 - i) for i in range(changes, n)))
    else:
        chances.append(erfc((changes - (n - 1) * c) / sqrt(2 * (n - 1) * c * (1 - c))) / 2)
    if len(alphabet) == 16:
        chances.append(HEX_LETTERS ** sum(map(str.isalpha, text)))
    # Fisher's method for independent tests.
    clear = -sum(log(max(p, 1e-300)) for p in chances)
    return exp(-clear) * sum(clear ** i / factorial(i) for i in range(len(chances)))


def judge(text: str) -> float:
    """The chance that plain writing looks like ``text``; 1 if it does not look random."""
    own = set(text)
    alphabet = next((a for a in ENCODINGS if own <= set(a)), None)
    if alphabet is None or own <= set(_DIGITS) or not looks_random(text, alphabet):
        return 1.0
    return chance_in_writing(text, alphabet)


def discoveries(chances: list[float], rate: float = FALSE_DISCOVERIES) -> float:
    """The largest chance that still counts as a find, among all that were tested."""
    ranked = sorted(chances)
    return max((p for i, p in enumerate(ranked, 1) if p <= rate * i / len(ranked)), default=-1.0)


def rule_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of all that the rules find."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def random_spans(text: str, taken: list[Span]) -> list[Span]:
    """Stretches that look like keys and that no span of ``taken`` touches."""
    tested = [(*m.span(), judge(m.group())) for m in _STRETCH.finditer(text)]
    highest = discoveries([p for _, _, p in tested])
    taken = sorted(taken)
    starts, reach = [s[0] for s in taken], [0, *accumulate((s[1] for s in taken), max)]
    return [(a, b, "random") for a, b, p in tested if p <= highest and reach[bisect_left(starts, b)] <= a]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = rule_spans(text)
            spans += random_spans(text, spans)
            rows.append([{"start": a, "end": b, "kind": k}
                         for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _SPANS)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every row as ``(doc_id, spans)``: start, end and kind of each secret, by start.

    Offsets are code points of the text, ends excluded. Null and empty texts have
    no spans; other columns are ignored, and repeated rows are kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, spans array<struct<start long, end long, kind string>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets in every document; counts and ``base_sha256`` cover what the rules find."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
