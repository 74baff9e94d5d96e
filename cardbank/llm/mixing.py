"""Mix sources to target weights by drawing fixed-length blocks of words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.llm.placement import fraction, running_totals
from cardbank.session import ensure_checkpoint_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_USES = 2
BLOCK_WORDS = 256
#: Blocks that a source is cut into at least, if it has as many words.
LEAST_BLOCKS = 128
SHARD_BLOCKS = 1 << 14
TASK_SLOTS = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"
#: Rounds of the swap-or-not shuffle; each lets half of all index pairs trade places.
ROUNDS = 24


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float,
                 most: float = MOST_USES) -> list[float]:
    """Split ``total`` by weight, none above ``most`` times its size; excess is shared anew."""
    out, open_ = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else weights[i] * unit
            total -= out[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def permuted(index: str, size: str, seed: str) -> str:
    """SQL for a pseudorandom permutation of 0 to ``size - 1`` (a swap-or-not shuffle).

    In every round an index and its mirror image around a keyed centre either
    both stay or trade places, as a hash of the pair decides.
    """
    mirror = f"pmod(xxhash64({seed}, r) - x, {size})"
    return (f"aggregate(sequence(1, {ROUNDS}), {index}, (x, r) -> if("
            f"xxhash64({seed}, r, greatest(x, {mirror})) % 2 = 0, x, {mirror}))")


def plan_sources(docs: DataFrame, weights: Sequence[float], share: float) -> pd.DataFrame:
    """One row per source: its target, the length and number of its blocks, and the slots it fills.

    Weights belong to sources in code-point order, null last, repeating. A
    source has at least ``LEAST_BLOCKS`` blocks, one per word if it is that
    short, so that whole blocks come near any target.
    """
    plan = docs.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    plan["null"] = plan["source"].isna()
    plan = plan.sort_values(["null", "source"], kind="stable").reset_index(drop=True)
    sizes = plan["source_size"].fillna(0).astype("int64").tolist()
    targets = target_sizes(sizes, [w for w, _ in zip(cycle(weights), sizes)], share * sum(sizes))
    lengths = [min(BLOCK_WORDS, max(1, n // LEAST_BLOCKS)) for n in sizes]
    blocks = [-(-n // length) for n, length in zip(sizes, lengths)]
    slots = [min(MOST_USES * b, round(t * b / n)) if n else 0 for t, b, n in zip(targets, blocks, sizes)]
    return pd.DataFrame({
        "source": [None if null else s for s, null in zip(plan["source"], plan["null"])],
        "number": range(len(plan)), "source_size": sizes, "target": targets,
        "block_words": lengths, "blocks": blocks, "slots": slots})


def _draw(slots: Sequence[int], shards: int, seed: int) -> Callable:
    """How many slots each source gets in an output shard, from a generator seeded by the shard."""
    wanted = np.array(slots, np.int64)
    size = -(-int(wanted.sum()) // shards)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                drawn = np.random.default_rng([seed, shard]).multinomial(size, wanted / wanted.sum())
                # One slot each in a shard of its own, so that no source goes without.
                drawn[(np.arange(len(drawn)) % shards == shard) & (wanted > 0)] += 1
                some = np.flatnonzero(drawn)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(some), shard, np.int32)), pa.array(some.astype(np.int32)),
                     pa.array(drawn[some])], ["out_shard", "number", "drawn"])
    return draw


def draw_slots(spark: SparkSession, slots: Sequence[int], seed: int) -> DataFrame:
    """Every slot of every source, with the output shard that drew it: ``number, slot, out_shard``.

    Each shard draws its counts by itself. The draws of a source add up to
    nearly the slots it should fill; its slots are dealt to the shards in
    proportion to what they drew, so the mix meets its targets.
    """
    shards = max(1, -(-sum(slots) // SHARD_BLOCKS))
    if not sum(slots):
        return spark.createDataFrame([], "number int, slot long, out_shard int")
    drawn = spark.range(shards).mapInArrow(_draw(slots, shards, seed), "out_shard int, number int, drawn long")
    wanted = spark.createDataFrame(list(enumerate(slots)), "number int, slots long")
    placed = running_totals(drawn.withColumn("order", F.col("out_shard") / shards), "number", "order",
                            ["out_shard"], {"first": "drawn"}, {"whole": "drawn"}).join(wanted, "number")
    # A given number of partitions stays as it is: these few rows grow into all slots.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(slots) // TASK_SLOTS)
    return placed.select("number", "out_shard", F.ceil(F.expr("first / whole * slots")).alias("first"),
                         F.ceil(F.expr("(first + drawn) / whole * slots")).alias("end")) \
        .where("end > first").repartition(tasks, "number", "out_shard") \
        .select("number", F.explode(F.expr("sequence(first, end - 1)")).alias("slot"), "out_shard")


def with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of ``text``; null has none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                seed: int = 5) -> DataFrame:
    """``docs``, sized by ``with_size``, and the words that the mix takes of each row.

    Adds ``source_size``, ``target`` (words wanted of the source), ``taken`` and
    ``spans``: arrays of ``(start, end, uses, shards)`` in words of the text, where
    ``shards`` are the output shards that its uses go to. ``docs`` has ``source``,
    ``size`` and any columns that tell its rows apart, none of them called like
    the added ones, ``start``, ``place``, ``order``, ``tie`` or ``block_words``.

    The rows of a source, shuffled by a seeded hash, lie on one tape of words
    that is cut into blocks of one length. Every output shard draws how many
    blocks it takes of each source from a multinomial distribution over the
    sources. The slots of a source run through a pseudorandom permutation of its
    blocks, so no block is used more than ``MOST_USES`` times, and blocks are
    joined with texts by index. Null and blank texts have no words and nothing
    taken; a null source is a source.
    """
    sized = docs.withColumns({
        "tie": F.xxhash64(F.lit(seed), *docs.columns),
        "order": fraction(F.xxhash64(F.lit(seed + 1), *docs.columns))})
    plan = plan_sources(sized.select("source", "size"), weights, share)
    sources = docs.sparkSession.createDataFrame(
        list(plan.drop(columns="slots").itertuples(index=False, name=None)),
        "named string, number int, source_size long, target double, block_words int, blocks long")
    placed = running_totals(sized, "source", "order", ["tie"], {"start": "size", "place": "1"}) \
        .join(sources.drop("blocks"), F.col("source").eqNullSafe(F.col("named")))
    uses = draw_slots(docs.sparkSession, plan["slots"].tolist(), seed) \
        .join(F.broadcast(sources.select("number", "blocks")), "number") \
        .withColumn("block", F.expr(permuted("slot % blocks", "blocks", "number"))) \
        .groupBy("number", "block").agg(F.count(F.lit(1)).alias("uses"), F.min("out_shard").alias("least"),
                                        F.max("out_shard").alias("most"))
    pieces = placed.where("size > 0").select(
        "number", "place", "start", "size", "block_words", F.explode(F.expr(
            "sequence(start div block_words, (start + size - 1) div block_words)")).alias("block"))
    # Spark takes the exploded slots for a small table; they grow with the corpus, so no broadcast.
    spans = pieces.join(uses.hint("merge"), ["number", "block"]).groupBy("number", "place").agg(
        F.array_sort(F.collect_list(F.struct(
            F.greatest(F.expr("block * block_words - start"), F.lit(0)).alias("start"),
            F.least(F.expr("(block + 1) * block_words - start"), "size").alias("end"),
            "uses", F.array_distinct(F.array("least", "most")).alias("shards")))).alias("spans"))
    taken = "aggregate(spans, 0L, (n, s) -> n + (s.end - s.start) * s.uses)"
    return placed.join(spans.hint("merge"), ["number", "place"], "left").select(
        *docs.columns, "source_size", "target",
        F.coalesce(F.expr(taken), F.lit(0)).alias("taken"), "spans")


def _words_used(text: pd.Series, size: pd.Series, spans: pd.Series, copy: pd.Series) -> pd.Series:
    """The words used at least ``copy`` times; the text as it is when that holds for all."""
    out = []
    for whole, n, own, least in zip(text, size, spans, copy):
        own = [(s["start"], s["end"]) for s in own if s["uses"] >= least]
        if sum(end - start for start, end in own) < n:
            at = [m.span() for m in re.finditer(WORD, whole)]
            whole = "\n".join(whole[at[start][0]:at[end - 1][1]] for start, end in own)
        out.append(whole)
    return pd.Series(out)


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mixed corpus: one row for each time that a document is used, in the columns of ``docs``.

    Where only some blocks of a text are used (again), the row holds just their
    words, and ``n_chars`` counts what is left.
    """
    words_used = F.pandas_udf(_words_used, "string")
    copies = F.explode(F.sequence(F.lit(1), F.array_max("spans.uses"))).alias("copy")
    sized = with_size(docs.select(F.struct("*").alias("own"), "source", "text"))
    used = mix_sources(sized).where("taken > 0").select("*", copies) \
        .withColumn("text", words_used("text", "size", "spans", "copy"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return used.select(*[new.get(c, F.col("own")[c]).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, and the output shards that they go to."""
    ensure_checkpoint_dir(spark)
    docs = with_size(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "source", "size", F.xxhash64("text").alias("text_hash")).checkpoint()
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", "taken",
        F.expr("array_sort(array_distinct(flatten(coalesce(spans.shards, array()))))").alias("out_shards"))
