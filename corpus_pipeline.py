"""The corpus pipeline: from raw documents to balanced training shards.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardbank.llm.decontamination import drop_contaminated
from cardbank.llm.mixing import mixed_texts
from cardbank.llm.near_duplicates import drop_near_duplicates
from cardbank.llm.sharding import assign_shards
from cardbank.llm.toxicity import drop_toxic
from cardbank.session import scratch_dir


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, judged by what the labelled ones teach."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixed_texts(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with their training shard and slot."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


#: Texts that Spark hands to Python at once. They may be long, and 10,000 of them, as is usual for
#: narrow rows, take much memory on both sides.
TEXTS_PER_BATCH = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; results lie in the shared folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, TEXTS_PER_BATCH)
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{out}/{number}"
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
