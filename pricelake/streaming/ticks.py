"""Streaming jobs over the broker's tick topic.

* ``decode`` — every message as a typed row (nothing dropped).
* ``silver`` — typed, checked, deduplicated ticks, dropping events more than
  the allowed delay behind the watermark of their arrival minute; failing
  messages go to quarantine and late ones to a late table for batch
  reconciliation.
* ``bars`` — OHLCV per symbol in event-time windows over the silver stream,
  emitted once the watermark passes a window's end.

Each job is a Structured Streaming query with a checkpoint, so stopping and
restarting it at any point neither repeats nor loses rows. The topic may come
from Kafka (:func:`from_kafka`) or from files holding its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.silver import tick_candidates
from pricelake.sources.sinks import write_once
from pricelake.streaming.slots import (
    KEY_STATE,
    MAX_FILE_AGE,
    SlotState,
    SlotWatermark,
    current_watermark,
    read_state,
    slot_watermarks,
    split_late,
    start,
    write_state,
)

MESSAGE_SCHEMA = ("topic_partition int, topic_offset bigint, enqueued_at timestamp, "
                  "key string, value string")
DECODED_COLUMNS = ("topic_partition", "topic_offset", "enqueued_at", "event_id", "symbol", "event_ts",
                   "price", "volume")
KEPT_COLUMNS = ("event_id", "symbol", "event_ts", "price", "volume")
DELIVERY_ORDER = ("enqueued_at", "topic_partition", "topic_offset")

# Arrival slots of the broker: one minute of enqueue time; ten minutes of allowed lateness.
TICK_WATERMARK = SlotWatermark(event_time="event_ts", arrival_time="enqueued_at", slot="1 minute",
                               delay="10 minutes")


def from_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The tick topic read from Kafka, in the columns the jobs expect."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("enqueued_at"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def from_files(spark: SparkSession, path: str, files_per_batch: int = 1, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """The tick topic from Parquet files of messages, consumed in file modification order."""
    return (spark.readStream.schema(MESSAGE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", max_file_age)
            .option("recursiveFileLookup", "true")
            .parquet(path))


def decode(messages: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Every message as a typed row, appended to ``out``."""
    rows = tick_candidates(messages).select(*DECODED_COLUMNS)
    return start(rows.writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", checkpoint).outputMode("append"), every)


class SilverTicks:
    """The micro-batch step of the silver tick stream.

    Folders under ``root``: ``silver`` (one folder per batch id, written once,
    since other streams read it), ``late`` and ``quarantine`` (overwritten when a
    batch is re-run), and the state tables.
    """

    def __init__(self, root: str, spec: SlotWatermark = TICK_WATERMARK):
        self.root = root
        self.spec = spec

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spec = self.spec
        # Decoded rows feed every output of the batch: decode once and keep them in memory
        # (a lost block is recomputed from the batch's source files).
        cand = tick_candidates(batch).persist()
        quarantine = cand.where(~F.col("well_formed") | (
            F.col("event_id").isNotNull() & F.col("event_ts").isNotNull() & (F.size("failed_rules") > 0)))
        quarantine.select("topic_partition", "topic_offset", "event_id", "symbol", "event_ts", "price",
                          "volume", "failed_rules") \
            .write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")

        passing = cand.where(F.col("well_formed") & F.col("event_id").isNotNull()
                             & F.col("event_ts").isNotNull() & (F.size("failed_rules") == 0)) \
            .select("topic_partition", "topic_offset", "enqueued_at", *KEPT_COLUMNS) \
            .withColumn("_slot", spec.slot_of())

        state = SlotState(self.root)
        prior_slots = state.read(passing, batch_id)
        prior_keys = read_state(spark, self.root, KEY_STATE, batch_id, "event_id bigint, event_ts timestamp")
        marks, slots = slot_watermarks(passing, prior_slots, spec)
        # Slot tables are tiny and feed the late split, the state and the watermark; keep them.
        marks, slots = marks.persist(), slots.persist()
        on_time, late = split_late(passing, marks, spec)

        late.select("topic_partition", "topic_offset", "enqueued_at", *KEPT_COLUMNS, "watermark",
                    (F.unix_micros("watermark") - F.unix_micros("event_ts")).alias("lateness_us")) \
            .write.mode("overwrite").parquet(f"{self.root}/late/batch_id={batch_id}")

        # Keep the first delivery of each event id not already kept by an earlier batch.
        fresh = on_time.join(prior_keys.select("event_id"), "event_id", "left_anti")
        first = Window.partitionBy("event_id").orderBy(*DELIVERY_ORDER)
        kept = (fresh.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
                .select(*KEPT_COLUMNS, *DELIVERY_ORDER).persist())
        write_once(kept, f"{self.root}/silver", batch_id)

        # State for the next batch: slot maxima, and kept keys still at or above the watermark.
        state.write(slots, batch_id)
        wm = current_watermark(slots, spec).scalar()
        keys = prior_keys.unionByName(kept.select("event_id", "event_ts")).where(F.lit(wm).isNull() | (F.col("event_ts") >= wm))
        write_state(keys, self.root, KEY_STATE, batch_id)
        for df in (kept, marks, slots, cand):
            df.unpersist()


def silver(messages: DataFrame, root: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run the silver tick stream (on a trigger with ``every``, else over what is available)."""
    return start(messages.writeStream.foreachBatch(SilverTicks(root))
                 .option("checkpointLocation", checkpoint), every)


def read_kept(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/silver").select(*KEPT_COLUMNS)


def read_late(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/late").drop("batch_id")


def kept_stream(spark: SparkSession, root: str, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """The silver ticks as a stream. Every trigger takes whole batches, so none is read in pieces."""
    return (spark.readStream.schema("event_id bigint, symbol string, event_ts timestamp, "
                                    "price decimal(18,4), volume bigint, enqueued_at timestamp")
            .option("maxFileAge", max_file_age)
            .option("recursiveFileLookup", "true").parquet(f"{root}/silver"))


def window_bars(kept: DataFrame, duration: str, delay: str = "10 minutes") -> DataFrame:
    """OHLCV per symbol and tumbling event-time window, final once the watermark passes its end."""
    seq = F.struct("event_ts", "event_id")
    return (kept.withWatermark("event_ts", delay)
            .groupBy("symbol", F.window("event_ts", duration).alias("w"))
            .agg(F.min_by("price", seq).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", seq).alias("close"),
                 F.sum("volume").cast("bigint").alias("volume"),
                 F.count(F.lit(1)).alias("n_ticks")))


def bars(kept: DataFrame, duration: str, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append each closed window once to ``out``."""
    return start(window_bars(kept, duration).writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", checkpoint).outputMode("append"), every)
