"""Streaming jobs over the polled quote snapshots.

* ``microbatch`` — every five-minute batch of quote files is typed, checked
  and upserted into the silver quotes table by (symbol, quote_ts): a stored
  row is replaced only by a row that wins the silver deduplication, so
  applying a batch twice changes nothing and the final table equals a batch
  rebuild.
* ``daily_bars`` — daily OHLCV per stock from the checked quotes, late
  snapshots dropped by the watermark of their polling slot, each day emitted
  once closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.dedup import keep_latest
from pricelake.operators.silver import quote_candidates
from pricelake.sources.sinks import table_exists, write_once
from pricelake.streaming.slots import (
    MAX_FILE_AGE,
    SlotState,
    SlotWatermark,
    slot_watermarks,
    split_late,
    start,
)

SNAPSHOT_SCHEMA = "file_path string, received_at timestamp, body string"
SILVER_QUOTE_COLUMNS = ("symbol", "quote_ts", "price", "volume", "ingest_ts", "processed_timestamp")

# Polling slots: five minutes of arrival time; ten minutes of allowed lateness.
QUOTE_WATERMARK = SlotWatermark(event_time="quote_ts", arrival_time="received_at", slot="5 minutes",
                                delay="10 minutes")


def from_files(spark: SparkSession, path: str, files_per_batch: int = 1, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Quote snapshots from Parquet files of (file_path, received_at, body), in modification order."""
    return (spark.readStream.schema(SNAPSHOT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", max_file_age)
            .option("recursiveFileLookup", "true")
            .parquet(path))


def _quarantine(cand: DataFrame) -> DataFrame:
    bad = ~F.col("well_formed") | (F.col("quote_ts").isNotNull() & (F.size("failed_rules") > 0))
    return cand.where(bad).select("file_path", "symbol", "quote_ts", "price", "volume", "failed_rules")


def _passing(cand: DataFrame) -> DataFrame:
    return cand.where(F.col("well_formed") & F.col("quote_ts").isNotNull() & (F.size("failed_rules") == 0))


class UpsertQuotes:
    """The micro-batch step that merges a batch of quote files into the silver quotes table.

    The table is partitioned by the UTC date of ``quote_ts``; only the dates a
    batch touches are read, merged and replaced. The merged rows are first
    stored beside the table, under the batch id.
    """

    def __init__(self, table: str, quarantine: str):
        self.table = table
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cand = quote_candidates(batch).persist()
        _quarantine(cand).write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
        incoming = _passing(cand).select(
            "symbol", "quote_ts", "price", "volume", F.col("received_at").alias("ingest_ts"),
            F.col("file_path").alias("source_path"), F.to_date("quote_ts").alias("quote_date"))
        if table_exists(spark, self.table):
            stored = spark.read.parquet(self.table).drop("processed_timestamp")
            touched = incoming.select("quote_date").distinct()
            candidates = stored.join(touched, "quote_date", "left_semi").unionByName(incoming)
        else:
            candidates = incoming
        merged = keep_latest(candidates, ["symbol", "quote_ts"], ["ingest_ts", "source_path"])
        # The merged rows are kept before any date is replaced. If that is interrupted, the re-run applies them
        # again instead of merging with a table that lacks dates.
        write_once(merged.withColumn("processed_timestamp", F.current_timestamp()), f"{self.table}_merged", batch_id)
        (spark.read.parquet(f"{self.table}_merged/batch_id={batch_id}").write.mode("overwrite")
         .partitionBy("quote_date").option("partitionOverwriteMode", "dynamic").parquet(self.table))
        cand.unpersist()


def microbatch(snapshots: DataFrame, table: str, quarantine: str, checkpoint: str,
               every: str | None = None) -> StreamingQuery:
    """Upsert quote files into the silver quotes table.

    With ``every`` (such as ``"5 minutes"``) the query keeps running on that
    trigger; without it, it processes what is available and stops.
    """
    return start(snapshots.writeStream.foreachBatch(UpsertQuotes(table, quarantine))
                 .option("checkpointLocation", checkpoint), every)


def read_silver_quotes(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*SILVER_QUOTE_COLUMNS)


class OnTimeQuotes:
    """The micro-batch step that keeps checked quotes not behind their slot's watermark."""

    def __init__(self, root: str, spec: SlotWatermark = QUOTE_WATERMARK):
        self.root = root
        self.spec = spec

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        passing = _passing(quote_candidates(batch)).select(
            "file_path", "received_at", "symbol", "quote_ts", "price", "volume"
        ).withColumn("_slot", self.spec.slot_of()).persist()
        state = SlotState(self.root)
        marks, slots = slot_watermarks(passing, state.read(passing, batch_id), self.spec)
        marks, slots = marks.persist(), slots.persist()
        on_time, _ = split_late(passing, marks, self.spec)
        write_once(on_time.select("file_path", "received_at", "symbol", "quote_ts", "price", "volume"),
                   f"{self.root}/kept", batch_id)
        state.write(slots, batch_id)
        for df in (passing, marks, slots):
            df.unpersist()


def on_time(snapshots: DataFrame, root: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep checked quotes that are not late for their polling slot."""
    return start(snapshots.writeStream.foreachBatch(OnTimeQuotes(root))
                 .option("checkpointLocation", checkpoint), every)


def kept_stream(spark: SparkSession, root: str, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    return (spark.readStream.schema("file_path string, received_at timestamp, symbol string, "
                                    "quote_ts timestamp, price decimal(18,4), volume bigint")
            .option("maxFileAge", max_file_age)
            .option("recursiveFileLookup", "true").parquet(f"{root}/kept"))


def daily_bars(kept: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
               every: str | None = None) -> StreamingQuery:
    """Daily OHLCV per symbol, each day appended once the watermark passes midnight.

    Quote volume is a running day total, so the day's volume is the one of the
    close quote.
    """
    seq = F.struct("quote_ts", "received_at", "file_path")
    bars = (kept.withWatermark("quote_ts", delay)
            .groupBy("symbol", F.window("quote_ts", "1 day").alias("w"))
            .agg(F.min_by("price", seq).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", seq).alias("close"),
                 F.max_by("volume", seq).alias("volume")))
    return start(bars.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                 .outputMode("append"), every)
