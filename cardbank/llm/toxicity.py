"""Toxicity scores that see through disguised spelling.

A disguised word is a noisy form of a plain one: letters replaced by digits or symbols, repeated,
or spaced out. Viterbi decoding finds the most likely plain letters under a character trigram
model, which is counted over all texts. Restored words and their stems are then weighed by how much more
often they occur in texts labelled toxic, in contexts that differ, so that copies of one text do
not count twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import exp, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.llm.shingles import chunks

#: Labelled texts of each class that the weights are fitted on, drawn by a hash of the id.
TRAINING_ROWS = 3000
#: A feature counts from this many different contexts in toxic texts, and this ratio to clean ones.
LEAST_CONTEXTS = 3
LEAST_RATIO = 12.0
STEMS = (4, 6)

#: Letters that a digit or symbol can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
SUBSTITUTED, REPEATED, DROPPED, JOINED = 1.0, 0.7, 2.5, 2.5
#: A blank between single characters, as in a word that is spaced out: joining is free and ending a word costs this.
SPACED, PARTED = "\t", 4.0
#: Letters that are words by themselves, and may stand before a word that is spaced out.
ONE_LETTER_WORDS = "aeiouy"
#: Punctuation around a word; before it, symbols that look like letters are kept.
AFTER = ".,;:!?%*$&#'\"()[]{}<>|/\\_-+="
BEFORE = "".join(c for c in AFTER if c not in LOOKALIKES)
_LENGTHENED = re.compile(r"([^\W\d_])\1")
_GAP = re.compile(r"[\s.,*_-]+")
_SINGLE = re.compile(r"(?<!\S)(\S) (?=\S(?!\S))")
_PIECES = re.compile(r"\S{1,3}(?:\s+\S{1,3}(?!\S))+|\S+")

#: What is spaced out after a one-letter word.
_AFTER_WORD = re.compile(rf"(?<=(?<![^\W_])[{ONE_LETTER_WORDS}][\s.*_-])\s*"
                         r"[^\s.*_-](?:[\s.*_-]+[^\s.*_-](?![^\W_])){2,}")
_REPEATS = re.compile(r"(.)\1+")
_LOOKALIKE = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")
#: Restored pieces that a task remembers.
KNOWN_PIECES = 50_000
#: Contexts that a task gathers before it hands them on.
CONTEXT_ROWS = 20_000

#: Character classes of the language model: word boundary, a to z, any other letter.
CLASSES = 28
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27
OTHER = 27
_CODES = {" ": 0} | {chr(96 + i): i for i in range(1, 27)}


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES ** 3, np.int64)
    for batch in batches:
        for part in chunks(batch.column("text")):
            data = np.frombuffer("\n".join(t for t in part.to_pylist() if t).encode("utf-8", "replace"),
                                 np.uint8)
            codes = _CLASS[data]
            if len(codes) > 2:
                counts += np.bincount((codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:],
                                      minlength=CLASSES ** 3)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["gram", "n"])


def language_model(docs: DataFrame) -> list:
    """Negative log-likelihood of each character class after two others, from all texts."""
    counts = docs.select("text").mapInArrow(_count_trigrams, "gram long, n long") \
        .groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(CLASSES ** 3, 0.1)
    table[counts["gram"]] += counts["n"]
    table = table.reshape(CLASSES, CLASSES, CLASSES)
    return (-np.log(table / table.sum(axis=2, keepdims=True))).tolist()


def restore(text: str, model: list) -> str:
    """The most likely plain spelling of disguised words, with blanks between them.

    Each position of the lattice keeps its letter, becomes a letter it looks
    like, repeats the one before, or, if it is no letter, is dropped or ends a
    word. The state is the last two characters written.
    """
    states: dict[tuple[str, str], tuple[float, tuple | None]] = {(" ", " "): (0.0, None)}
    for last, char in zip(" " + text, text):
        after: dict[tuple[str, str], tuple[float, tuple | None]] = {}
        plain = char.isalpha()
        letters = [(char, 0.0)] if plain else [(c, SUBSTITUTED) for c in LOOKALIKES.get(char, "")]
        dropped = {" ": JOINED, SPACED: 0.0}.get(char, DROPPED)
        ending = PARTED if char == SPACED else DROPPED if letters else 0.0
        for (a, b), (cost, path) in states.items():
            before = model[_CODES.get(a, OTHER)][_CODES.get(b, OTHER)]
            moves = [((b, c), cost + extra + before[_CODES.get(c, OTHER)], (c, path)) for c, extra in letters]
            if not last.isspace() and any(c == b for c, _ in letters):
                moves.append(((a, b), cost + REPEATED, path))
            if not plain:
                moves.append(((a, b), cost + (min(ending, dropped) if b == " " else dropped), path))
                if b != " ":
                    moves.append(((b, " "), cost + ending + before[0], (" ", path)))
            for state, total, way in moves:
                if state not in after or total < after[state][0]:
                    after[state] = total, way
        states = after
    _, path = min(((cost + (model[_CODES.get(a, OTHER)][_CODES.get(b, OTHER)][0] if b != " " else 0.0), path)
                   for (a, b), (cost, path) in states.items()), key=lambda s: s[0])
    out = []
    while path:
        out.append(path[0])
        path = path[1]
    return "".join(reversed(out)).strip()


def pieces(text: str) -> Iterator[str]:
    """The words of a text; neighbours of up to three characters stay together, as they may be one word.

    They come one by one, since a list of them takes several times the memory of a long text.
    """
    return (found.group() for found in _PIECES.finditer(text))


def plain_word(piece: str, model: list) -> str:
    """A lower-case piece without punctuation around it, restored if it may be disguised."""
    core = piece.lstrip(BEFORE).rstrip(AFTER)
    if core.isalpha() and not _LENGTHENED.search(core) or not any(c.isalpha() for c in core):
        return core
    return restore(_SINGLE.sub(rf"\1{SPACED}", _GAP.sub(" ", core)), model)


def features(word: str) -> set[str]:
    """The stems of a word, and the whole word with a blank after it."""
    return {word[:n] for n in STEMS if len(word) >= STEMS[0]} | {f"{word} "} if word else set()


def readings(piece: str, model: list) -> dict[str, set[str]]:
    """The words that a piece may hold, with their features.

    Words of letters only also count as they are written, since a repeated
    letter or a blank may belong there. Letters cannot tell if a one-letter word
    before a spaced-out one is part of it: both ways count.
    """
    words = plain_word(piece, model).split()
    if spelled := _AFTER_WORD.search(piece):
        words += plain_word(spelled.group(), model).split()
    found = {word: features(word) for word in words}
    for word in piece.split():
        word = word.lstrip(BEFORE).rstrip(AFTER)
        if word.isalpha():
            found.setdefault(word, {f"{word} "})
    return found


def _contexts(model: list) -> Callable:
    """Features with the word before them, for each label; repeats are few, but may occur."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {}
        seen: set[tuple[str, str, int]] = set()

        def gathered() -> pa.RecordBatch:
            columns = zip(*seen) if seen else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32()))],
                ["feature", "before", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                before = ""
                for piece in pieces((text.as_py() or "").lower()):
                    words = known.get(piece)
                    if words is None:
                        if len(known) > KNOWN_PIECES:
                            known.clear()
                        words = known[piece] = tuple((w, tuple(own)) for w, own in readings(piece, model).items())
                    for word, own in words:
                        seen.update((feature, before, toxic) for feature in own)
                        before = word
                    if len(seen) >= CONTEXT_ROWS:
                        yield gathered()
                        seen.clear()
        yield gathered()
    return contexts


@dataclass
class Scorer:
    """Weights of toxic features, and the logistic curve from their sum to a probability."""

    model: list
    weights: dict[str, float]
    bias: float = 0.0
    slope: float = 1.0

    def evidence(self, texts: Iterable[str | None]) -> list[float]:
        """Summed weights of the distinct restored words of each text."""
        return list(map(self.reader(), texts))

    def reader(self) -> Callable[[str | None], float]:
        """The evidence in one text; remembers the pieces of texts it has read."""
        if not self.weights:
            return lambda text: 0.0
        listed = ahocorasick.Automaton()
        for feature in self.weights:
            listed.add_word(_REPEATS.sub(r"\1", feature.strip()), True)
        listed.make_automaton()
        known: dict[str, dict[str, float] | None] = {}

        def read(text: str | None) -> float:
            found: dict[str, float] = {}
            for piece in {*pieces((text or "").lower())}:
                if piece not in known:
                    if len(known) > KNOWN_PIECES:
                        known.clear()
                    known[piece] = self._weights(piece, listed) or None
                if weights := known[piece]:
                    found |= weights
            return sum(found.values())
        return read

    def _weights(self, piece: str, listed: ahocorasick.Automaton) -> dict[str, float]:
        """Weights of the toxic words that a piece restores to.

        Restoring letters only merges repeats and moves blanks, so a piece whose
        letters hold no listed feature, repeats merged, need not be restored.
        """
        if not _LOOKALIKE.search(piece):
            letters = _REPEATS.sub(r"\1", "".join(filter(str.isalpha, piece)))
            if next(listed.iter(letters), None) is None:
                return {}
        own = {word: max(self.weights.get(f, 0.0) for f in found)
               for word, found in readings(piece, self.model).items()}
        return {word: weight for word, weight in own.items() if weight}

    def score(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.bias + self.slope * evidence))))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Logistic regression on one feature, with classes weighted to ``prior`` and a small penalty."""
    weight = np.where(toxic == 1, prior / max(1, (toxic == 1).sum()),
                      (1 - prior) / max(1, (toxic == 0).sum()))
    x = np.column_stack([np.ones(len(evidence)), evidence])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 1e-4])
        beta += np.linalg.solve(hessian, x.T @ (weight * (toxic - p)) - np.array([1e-6, 1e-4]) * beta)
    return float(beta[0]), float(max(beta[1], 0.0))


def fit_scorer(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Learn from ``labels`` (``doc_id``, ``toxic``); ids that only one of the tables has are ignored.

    The language model counts all texts. Weights are fitted on up to
    ``TRAINING_ROWS`` labelled texts of each class. Without toxic examples
    every text scores near zero.
    """
    model = language_model(docs)
    known = labels.where("toxic in (0, 1) and doc_id is not null") \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")) \
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = F.broadcast(known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
                        .unionByName(known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id")
                                     .limit(TRAINING_ROWS)))
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic") \
        .dropDuplicates().repartition(F.xxhash64("text"))
    counts = sample.mapInArrow(_contexts(model), "feature string, before string, toxic int").distinct() \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    total = max(1, min(sizes.get(1, 0), TRAINING_ROWS)), max(1, min(sizes.get(0, 0), TRAINING_ROWS))
    # A standard error less, as a rare feature may be there by chance.
    sure = F.col("toxic") - F.sqrt("toxic")
    ratio = (sure / total[0]) / ((F.col("clean") + 0.5) / total[1])
    chosen = counts.where(F.col("toxic") >= LEAST_CONTEXTS).withColumn("ratio", ratio) \
        .where(F.col("ratio") >= LEAST_RATIO).toPandas()
    scorer = Scorer(model, {s: log(r) for s, r in zip(chosen["feature"], chosen["ratio"])})
    fitted = sample.mapInArrow(_evidence(scorer), "toxic int, evidence double").toPandas()
    if sizes.get(1):
        scorer.bias, scorer.slope = _fit_curve(
            fitted["evidence"].to_numpy(), fitted["toxic"].to_numpy(), sizes[1] / sum(sizes.values()))
    else:
        scorer.bias = -5.0
    return scorer


def _evidence(scorer: Scorer) -> Callable:
    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = scorer.reader()
        for batch in batches:
            found = pa.array((read(t.as_py()) for t in batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), found], ["toxic", "evidence"])
    return evidence


def _toxicity(scorer: Scorer) -> Callable:
    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = scorer.reader()
        for texts in batches:
            yield pa.array((scorer.score(read(t.as_py())) for t in texts), pa.float64())
    return toxicity


def score_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; a null text scores as an empty one."""
    return docs.withColumn("toxicity", _toxicity(scorer)("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, in their own columns."""
    return docs.where(_toxicity(fit_scorer(docs, labels))("text") < threshold)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out.

    Documents whose crc32 of the id leaves no remainder by five are held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, fit_scorer(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
