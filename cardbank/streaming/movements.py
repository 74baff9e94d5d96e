"""Streaming card-movement jobs: ingestion, guarded balances, hourly totals.

Movements arrive out of order, some of them weeks late, and some twice. Each
micro-batch first drops what was delivered before, by comparing it with the
stored rows of the same event dates, so no movement is too late and no keyed
state grows. The batch operators then run on the cards that the micro-batch
touches.

A late movement can revise balance checks: then the affected rows are written
as a new version, and the current answer is the latest version per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.operators.fold import guarded_balance_fold
from cardbank.plans.movements import clean_movements, movement_hourly_totals, quarantined_movements
from cardbank.sources.tables import Tables
from cardbank.streaming.common import (earlier_batches, job_dirs, latest_versions, read_versions,
                                       run_batches, store_by_date, table_stream, versioned_sink)

CLEAN_SCHEMA = ("movement_id long, card_id long, kind string, amount decimal(18,2), "
                "ts timestamp_ntz, ingested_at timestamp_ntz, instalments int, channel string, "
                "merchant string, event_date date")
BAD_SCHEMA = ("movement_id long, card_id long, kind string, amount decimal(18,2), "
              "ts timestamp_ntz, ingested_at timestamp_ntz, instalments int, channel string, "
              "merchant string, rule string, event_date date")
OUTCOME_SCHEMA = ("movement_id long, card_id long, kind string, amount decimal(18,2), "
                  "ts timestamp_ntz, accepted boolean, balance_after decimal(18,2)")
TOTAL_SCHEMA = ("card_id long, window_start timestamp_ntz, kind string, movement_count long, "
                "total_amount decimal(18,2)")


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _store_new(spark: SparkSession, rows: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
    """Store the rows not delivered in earlier batches, by event date, and return them.

    A redelivered movement is an exact copy, so it lies in the same event date
    and only those partitions are read.
    """
    known = earlier_batches(spark, path, schema, batch_id).select("event_date", "movement_id")
    own = f"{path}/_batch={batch_id}"
    store_by_date(rows.join(known, ["event_date", "movement_id"], "left_anti").select(*_names(schema)), own)
    return spark.read.schema(schema).parquet(own)


def _store_clean(t: Tables, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    return _store_new(t.spark, clean_movements(t, batch), path, CLEAN_SCHEMA, batch_id)


def stream_ingest_card_movements(spark: SparkSession, folder: str, out_dir: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest movements as a stream: clean rows by event_date, invalid rows quarantined.

    One stream writes both: clean movements under ``out/clean`` and the others,
    with the first rule they fail, under ``out/quarantine``. Returns the clean
    rows written so far.
    """
    out, ck = job_dirs(spark, "ingest_card_movements", out_dir, checkpoint)
    t = Tables(spark, folder)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        _store_clean(t, batch, f"{out}/clean", batch_id)
        bad = quarantined_movements(t, batch).withColumn("event_date", F.to_date("ts"))
        _store_new(spark, bad, f"{out}/quarantine", BAD_SCHEMA, batch_id)
    run_batches(table_stream(spark, folder, "card_movements", max_files_per_trigger), ingest, ck)
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/clean").select(*_names(CLEAN_SCHEMA))


def stream_card_balances(spark: SparkSession, folder: str, out_dir: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Guarded card balances kept current from the movement stream.

    Each micro-batch folds, per card, only its new movements and the stored
    ones after the earliest of them, starting from the stored balance at that
    point. The latest outcome per movement equals the batch fold.
    """
    out, ck = job_dirs(spark, "card_balances", out_dir, checkpoint)
    t = Tables(spark, folder)
    at = F.struct("ts", "movement_id")

    def fold(batch: DataFrame, batch_id: int) -> None:
        fresh = _store_clean(t, batch, f"{out}/movements", batch_id)
        since = fresh.groupBy("card_id").agg(F.min(at).alias("since"))
        stored = latest_versions(earlier_batches(spark, f"{out}/outcomes", OUTCOME_SCHEMA, batch_id),
                                 ["movement_id"]).join(since, "card_id")
        before = stored.filter(at < F.col("since")).groupBy("card_id") \
            .agg(F.max_by("balance_after", at).alias("carried"))
        opening = t.cards.select("card_id", "balance").join(since, "card_id", "left_semi") \
            .join(before, "card_id", "left") \
            .select("card_id", F.coalesce("carried", "balance").alias("balance"))
        again = stored.filter(at > F.col("since"))
        columns = ["movement_id", "card_id", "kind", "amount", "ts"]
        outcomes = guarded_balance_fold(fresh.select(*columns).unionByName(again.select(*columns)), opening)
        versioned_sink(f"{out}/outcomes")(outcomes.select(*_names(OUTCOME_SCHEMA)), batch_id)
    run_batches(table_stream(spark, folder, "card_movements", max_files_per_trigger), fold, ck)
    return read_versions(spark, f"{out}/outcomes", ["movement_id"], OUTCOME_SCHEMA) \
        .select(*_names(OUTCOME_SCHEMA))


def stream_movement_hourly_totals(spark: SparkSession, folder: str, out_dir: str | None = None,
                                  checkpoint: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per card, event hour and kind: count and total of the movements read so far.

    Each micro-batch adds the totals of its own new movements; reading adds
    them up, so a late movement counts whenever it arrives.
    """
    out, ck = job_dirs(spark, "movement_hourly_totals", out_dir, checkpoint)
    t = Tables(spark, folder)

    def total(batch: DataFrame, batch_id: int) -> None:
        fresh = _store_clean(t, batch, f"{out}/movements", batch_id)
        versioned_sink(f"{out}/totals")(movement_hourly_totals(t, fresh), batch_id)
    run_batches(table_stream(spark, folder, "card_movements", max_files_per_trigger), total, ck)
    return spark.read.schema(TOTAL_SCHEMA).parquet(f"{out}/totals") \
        .groupBy("card_id", "window_start", "kind").agg(
            F.sum("movement_count").alias("movement_count"),
            F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"))
