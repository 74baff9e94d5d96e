"""Near-duplicate texts by an inverted join over MinHash signature coordinates.

1. Every text becomes its set of word shingles and a signature of ``COORDINATES`` minima. Texts
   with equal sets form one class, so copies cost nothing from here on.
2. Classes are posted under each (coordinate, value) pair. Values of a single class cannot
   collide and are skipped. Two similar classes share at least ``MATCHES`` values, hence one
   among the rarest ``own values - MATCHES + 1`` of each: only these stay posted. Passages that
   many documents share have frequent values, which this leaves out.
3. In each posting list the class with the most frequent values, the likely original of a group
   of near copies, becomes the hub; all lists of a hub form a family, so two similar classes
   always meet in a family. No list is expanded into pairs.
4. Within a family, the collisions of two classes are counted over all coordinates. Pairs with at
   least ``MATCHES`` are kept and confirmed on their full shingle sets.
5. A large family is cut into blocks, each compared together with the hub first. What the hub
   reaches is linked already, so only the classes that it doesn't reach go on to meet the other
   blocks. Very many near copies of one text therefore cost no more than their own size.
6. The links found are joined into components.

With 96 coordinates and 56 matches, a pair at the threshold of 0.75 is missed with a probability
of about one in ten thousand, and a closer pair far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardbank.llm.components import connected_components
from cardbank.llm.shingles import chunks, mix, shingle_sets, signatures
from cardbank.session import ensure_checkpoint_dir, scratch_dir
from cardbank.sources.files import write_and_read

COORDINATES = 96
MATCHES = 56
SIMILARITY_PERCENT = 75
#: Shingles that one block of a family holds; a text weighs at least ``LEAST_WEIGHT``.
BLOCK_SHINGLES = 1 << 18
LEAST_WEIGHT = 64


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in chunks(batch.column("text")):
            sets = shingle_sets(part)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list[bytes | None] = [None] * len(sets)
            rows: list[np.ndarray | None] = [None] * len(sets)
            for i, row in zip(full, signatures([sets[i] for i in full], COORDINATES)):
                both = [sets[i].sum(dtype=np.uint64), mix(sets[i]).sum(dtype=np.uint64)]
                keys[i], rows[i] = np.array(both, np.uint64).tobytes(), row
            own = batch.slice(at, len(part))
            at += len(part)
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("text_hash"),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(rows, pa.list_(pa.int32()))],
                ["doc_id", "text_hash", "n_shingles", "key", "signature"])


def links_within(sets: list[np.ndarray], rows: np.ndarray, start: int = 0,
                 percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that join the similar sets among ``sets`` into their components.

    ``rows`` holds their signatures. A search from set to set, beginning at
    ``start``: the collisions of each one reached are counted with all those
    not reached yet, and pairs above the match threshold are confirmed on
    their full sets.
    """
    size = np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(element, np.cumsum(size)[:-1])
    marked = np.zeros(element.max() + 1, bool)
    left = np.r_[start, np.delete(np.arange(len(sets)), start)]
    rest = rows[left]
    links, queue = [], []
    while queue or len(left):
        if not queue:
            queue.append(int(left[0]))
            left, rest = left[1:], rest[1:]
        x = queue.pop()
        near = np.flatnonzero(np.count_nonzero(rest == rows[x], axis=1) >= MATCHES)
        if not len(near):
            continue
        marked[own[x]] = True
        shared = np.array([np.count_nonzero(marked[own[y]]) for y in left[near]])
        marked[own[x]] = False
        near = near[100 * shared >= percent * (size[left[near]] + size[x] - shared)]
        close = left[near].tolist()
        links += [(x, y) for y in close]
        queue += close
        left, rest = np.delete(left, near), np.delete(rest, near, axis=0)
    return links


def _compare(block: pa.Table) -> pa.Table:
    """Links ``(a, b)`` within a block; classes that a leading hub doesn't reach follow as ``a`` alone."""
    sets = shingle_sets(block.column("text").combine_chunks())
    rows = block.column("signature").combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
    leading = np.flatnonzero(block.column("leads").to_numpy())
    links = links_within(sets, rows, int(leading[0]) if len(leading) else 0)
    alone = []
    if len(leading):
        reached = {int(leading[0])}
        for x, y in links:
            if x in reached:
                reached.add(y)
        alone = [i for i in range(len(sets)) if i not in reached]
    keys = block.column("key").combine_chunks()
    a = [x for x, _ in links] + alone
    b = [y for _, y in links] + [None] * len(alone)
    return pa.table({"hub": block.column("hub").combine_chunks().take(pa.array(a, pa.int64())),
                     "a": keys.take(pa.array(a, pa.int64())), "b": keys.take(pa.array(b, pa.int64()))})


def _families(classes: DataFrame) -> DataFrame:
    """Distinct ``(hub, id)`` rows; similar classes always share a hub."""
    posts = classes.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", (F.shiftleft(F.col("at").cast("long"), 32)
               .bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF))).alias("post"))
    posts = posts.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("post"))) \
        .where("n > 1")
    own = Window.partitionBy("id")
    posts = posts.select(
        "id", "post", F.count(F.lit(1)).over(own).alias("shared"), F.sum("n").over(own).alias("weight"),
        F.row_number().over(own.orderBy("n", "post")).alias("rank")) \
        .where((F.col("shared") >= MATCHES) & (F.col("rank") <= F.col("shared") - MATCHES + 1)) \
        .select("id", "post", "weight").checkpoint()
    hubs = posts.groupBy("post").agg(F.max(F.struct("weight", "id"))["id"].alias("hub"),
                                     F.count(F.lit(1)).alias("n")).where("n > 1")
    return posts.join(hubs, "post").select("hub", "id").distinct()


def _member_texts(members: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The signature and the full text of one document for each class in a family.

    The texts are stored compressed, so that ``docs`` is shuffled only once
    however often its classes are compared.
    """
    wanted = members.select("key").distinct().join(classes, "key").select("key", "sample.*")
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"])
                      & (docs["text_hash"] == wanted["text_hash"])) \
        .groupBy("key").agg(F.first("text").alias("text"))
    return write_and_read(texts.join(classes.select("key", "signature"), "key"),
                          scratch_dir(docs.sparkSession, "near_duplicates"))


def _compare_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the classes of each block ``(hub, i, j)``."""
    return members.select("hub", "i", "j", "key", "leads").join(texts, "key") \
        .groupBy("hub", "i", "j").applyInArrow(_compare, "hub long, a binary, b binary")


def _links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of class keys ``(a, b)`` whose full shingle sets are similar."""
    weight = F.greatest(F.col("n_shingles"), F.lit(LEAST_WEIGHT))
    members = _families(classes).join(classes.select("id", "key", weight.alias("weight")), "id").checkpoint()
    texts = _member_texts(members, docs, classes)
    # A block holds at least as much as the longest text, so that copies of a long hub stay few.
    room = F.greatest(F.lit(BLOCK_SHINGLES), F.max("weight"))

    def blocks(weight: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / room).cast("int")

    def dealt(n: str) -> Column:
        return F.pmod(F.xxhash64("key"), F.col(n)).cast("int")

    sizes = members.groupBy("hub").agg(blocks(F.col("weight")).alias("n"))
    first = members.join(sizes, "hub").withColumn("leads", (F.col("id") == F.col("hub")) & (F.col("n") > 1)) \
        .withColumn("i", F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), F.col("n") - 1))
                                   .otherwise(F.array(dealt("n"))))).withColumn("j", F.col("i"))
    found = _compare_blocks(first, texts).checkpoint()
    links, alone = found.where("b is not null"), found.where("b is null").select("hub", F.col("a").alias("key"))
    if alone.isEmpty():
        return links
    # Blocks of classes that their hub doesn't reach come first, and meet each other and all others.
    marked = members.join(alone.select("hub").distinct(), "hub", "left_semi") \
        .join(alone.withColumn("alone", F.lit(True)), ["hub", "key"], "left")
    sizes = marked.groupBy("hub").agg(blocks(F.expr("if(alone, weight, 0)")).alias("n"),
                                      blocks(F.expr("if(alone, 0, weight)")).alias("others"))
    mine = F.when(F.col("alone"), dealt("n")).otherwise(F.col("n") + dealt("others"))
    second = marked.join(sizes, "hub").withColumn("mine", mine).withColumn("other", F.explode(
        F.sequence(F.lit(0), F.expr("if(alone, n + others, n) - 1")))) \
        .withColumns({"i": F.least("mine", "other"), "j": F.greatest("mine", "other"), "leads": F.lit(False)})
    return links.unionByName(_compare_blocks(second, texts))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``(doc_id, text_hash, n_shingles, component_id)``.

    ``component_id`` is the smallest id that similar texts connect, the row's
    own included; ids may be null or repeat, and null ids never become one
    while another exists. A text without words (null, empty, blank) has no
    shingles and keeps its own id. Other columns of ``docs`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    prints = narrow.mapInArrow(
        _fingerprint, f"doc_id {kind}, text_hash long, n_shingles long, key binary, "
                      "signature array<int>").checkpoint()
    classes = prints.where("key is not null").groupBy("key").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_hash")).alias("sample")) \
        .withColumn("id", F.xxhash64("key")).checkpoint()
    roots = connected_components(_links(narrow, classes), "a", "b").withColumnRenamed("node", "key")
    named = roots.join(classes.select("key", "least"), "key")
    named = named.select("key", "root").join(
        named.groupBy("root").agg(F.min("least").alias("reached")), "root").drop("root")
    ids = classes.select("key", "least").join(named, "key", "left") \
        .select("key", F.coalesce("reached", "least").alias("component_id"))
    return prints.join(ids, "key", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts, the one with the smallest ``doc_id``.

    Rows without an id stay only where no row of their group has one. Of rows
    repeated with the same id and text, one stays.
    """
    kept = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select("doc_id", "text_hash").distinct()
    hashed = docs.select(F.struct("*").alias("own"), F.col("doc_id").alias("id"),
                         F.xxhash64("text").alias("hash"))
    same = Window.partitionBy("id", "hash").orderBy(F.lit(0))
    return hashed.join(kept, hashed["id"].eqNullSafe(kept["doc_id"])
                       & (hashed["hash"] == kept["text_hash"]), "left_semi") \
        .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("own.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, n_shingles, component_id, kept``."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
