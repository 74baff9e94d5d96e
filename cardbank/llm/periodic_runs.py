"""Runs of words that repeat with a period, and texts with every run cut down to its first period.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are identical)
and at least ``LEAST_WORDS`` and ``2 * q`` words, which no neighbouring word extends.

- Recursive frequency splitting: every word of a run occurs in it twice or more. So a word that its
  segment holds once lies in no run and splits the segment. What is left is counted anew until
  nothing splits; most texts are gone by then.
- Lag scan: within a run of period ``q``, words agree with those ``q`` further on for at least
  ``max(q, LEAST_WORDS - q)`` words on end. Looking at one phrase in so many finds every run, so all
  lags of a segment of n words take about n * log(n) looks. Each hit is then extended both ways.

Segments of many texts are scanned together. Words are those between spaces and the control
characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.llm.shingles import chunks

LEAST_WORDS = 12
#: Hits of the lag scan that are extended together.
HITS = 1 << 18
#: The lag scan looks at phrases of 2 ** PHRASE words, as single words agree by chance too often.
PHRASE = 2


def split_segments(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The places ``at`` whose words may lie in a run; gaps between places separate segments."""
    different = words.max(initial=0) + 1
    while len(at):
        segment = np.cumsum(np.diff(at, prepend=at[0]) != 1)
        _, name, count = np.unique(segment * different + words[at], return_inverse=True, return_counts=True)
        stays = (count[name] > 1) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        if stays.all():
            break
        at = at[stays]
    return at


def _phrases(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, numbers that name the phrase of so many words at each place."""
    names, size = [words], 1
    while size * 2 <= longest:
        last, n = names[-1], len(words)
        longer = np.arange(n, 2 * n)  # phrases that the end cuts off are like no other
        pairs = last[:-size] * (2 * n) + last[size:]
        longer[:len(pairs)] = np.unique(pairs, return_inverse=True)[1]
        names.append(longer)
        size *= 2
    return names


def _extend(names: list[np.ndarray], at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place, the last excluded, up to which words agree with those ``lag`` further on."""
    start, end = at.copy(), at.copy()
    for power in reversed(range(len(names))):
        name, size = names[power], 1 << power
        end += size * (name[end] == name[end + lag])
        back = start - size
        start -= size * ((back >= 0) & (name[back] == name[back + lag]))
    return start, end + lag


def scan_lags(words: np.ndarray, longest: int) -> np.ndarray:
    """``(start, end, period)`` of all runs, given numbered words with unique ones between segments."""
    names = _phrases(words, max(longest, 1 << PHRASE))
    phrase = names[PHRASE]
    runs, hits, waiting = [np.empty((0, 3), np.int64)], [], 0
    for lag in range(1, longest // 2 + 1):
        agreeing = max(lag, LEAST_WORDS - lag)
        places = slice(0, len(words) - lag, agreeing - (1 << PHRASE) + 1)
        found = np.flatnonzero(phrase[:-lag][places] == phrase[lag:][places]) * places.step
        if len(found):
            hits.append((found, np.full(len(found), lag)))
            waiting += len(found)
        if hits and (waiting >= HITS or lag == longest // 2):
            at, lags = map(np.concatenate, zip(*hits))
            start, end = _extend(names, at, lags)
            long = end - start >= np.maximum(LEAST_WORDS, 2 * lags)
            runs.append(_smallest_periods(np.column_stack([start, end, lags])[long]))
            hits, waiting = [], 0
    return _smallest_periods(np.concatenate(runs))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """A stretch that repeats with period q does so with 2q: of equal stretches the smallest period stays."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)]


def find_runs(texts: pa.Array) -> tuple[list[list[bytes]], list[np.ndarray]]:
    """The words of each text, and its runs as ``(start, end, period)`` by start, then end."""
    split = [(t or "").encode().split() for t in texts.to_pylist()]
    sizes = np.array([len(own) for own in split], np.int64)
    begins = np.cumsum(sizes) - sizes
    numbers = pa.array([w for own in split for w in own], pa.large_binary()).dictionary_encode().indices \
        .to_numpy().astype(np.int64)
    if not len(numbers):
        return split, [np.empty((0, 3), np.int64)] * len(split)
    # Texts lie one place apart, so that no segment spans two of them.
    text = np.repeat(np.arange(len(split)), sizes)
    spread = np.zeros(len(numbers) + len(split), np.int64)
    places = np.arange(len(numbers)) + text
    spread[places] = numbers
    at = split_segments(spread, places)
    first = np.diff(at, prepend=-2) != 1
    packed = np.arange(len(at)) + np.cumsum(first)  # one free place before each segment
    words = np.arange(len(at) + first.sum() + 1) + numbers.max() + 1
    words[packed] = spread[at]
    words = np.unique(words, return_inverse=True)[1]
    longest = int(np.diff(np.flatnonzero(np.append(first, True))).max(initial=0))
    runs = scan_lags(words, longest) if longest else np.empty((0, 3), np.int64)
    origin = np.zeros(len(words), np.int64)
    origin[packed] = at
    start = origin[runs[:, 0]]
    owner = text[np.searchsorted(places, start)] if len(runs) else start
    start = start - owner - begins[owner]
    runs = np.column_stack([start, start + runs[:, 1] - runs[:, 0], runs[:, 2]])
    return split, np.split(runs, np.searchsorted(owner, np.arange(1, len(split))))


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by blanks, without those that follow the first period of a run."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode()


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in chunks(batch.column("text")):
            split, found = find_runs(part)
            runs = [[{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()] for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(done, len(part)), pa.array(runs, _RUNS),
                 pa.array(map(collapse, split, found), pa.string())], ["doc_id", "runs", "collapsed"])
            done += len(part)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every row as ``(doc_id, runs, collapsed)``: start, length and period of each run, and the short text.

    Starts count words from 0. A null or blank text has no runs and an empty
    ``collapsed``; other columns are ignored, and repeated rows are kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, runs array<struct<start long, length long, period long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the short text."""
    found = find_periodic_runs(docs).withColumn("runs", F.array_sort(F.transform(
        "runs", lambda r: F.struct(*[r[name].alias(name) for name in ("start", "period", "length")]))))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
