"""Incremental load of the raw feeds into bronze, the system of record.

Vendor history lines, polled quote files and broker events each have a stream, a
bronze table and a checkpoint of their own. Payloads are stored exactly as
received, with where and when they arrived. The file sink commits every batch
with the checkpoint, so a stop at any point neither repeats nor loses a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.sources.quote_files import quote_fields, stream_documents
from pricelake.streaming.quotes import SNAPSHOT_SCHEMA
from pricelake.streaming.slots import MAX_FILE_AGE, start
from pricelake.streaming.ticks import MESSAGE_SCHEMA

RECORD = ("source string, source_path string, record_no bigint, record_key string, payload string, "
          "ingest_ts timestamp, ingest_date date")
LINE_SCHEMA = "file_path string, line_no int, line string, file_modified_at timestamp"


def _records(feed: DataFrame, source: str, path: Column | str, number: Column | str, payload: str, arrived: str,
             key: Column | str | None = None) -> DataFrame:
    def col(c: Column | str) -> Column:
        return F.col(c) if isinstance(c, str) else c

    return feed.select(F.lit(source).alias("source"), col(path).cast("string").alias("source_path"),
                       col(number).cast("bigint").alias("record_no"),
                       (F.lit(None) if key is None else col(key)).cast("string").alias("record_key"),
                       F.col(payload).alias("payload"), F.col(arrived).alias("ingest_ts"), F.to_date(arrived).alias("ingest_date"))


def history_records(lines: DataFrame) -> DataFrame:
    """Bronze records of vendor history lines, headers and blank lines included."""
    return _records(lines, "csv", "file_path", "line_no", "line", "file_modified_at")


def quote_records(snapshots: DataFrame) -> DataFrame:
    """Bronze records of quote files."""
    return _records(snapshots, "quotes", "file_path", F.lit(1), "body", "received_at")


def tick_records(messages: DataFrame) -> DataFrame:
    """Bronze records of broker messages: the topic partition and offset say where each came from."""
    return _records(messages, "ticks", "topic_partition", "topic_offset", "value", "enqueued_at", "key")


# For each feed: its raw table, the columns of the table, and how its rows become bronze records.
FEEDS = {
    "csv": ("history_lines", LINE_SCHEMA, history_records),
    "quotes": ("quote_snapshots", SNAPSHOT_SCHEMA, quote_records),
    "ticks": ("tick_messages", MESSAGE_SCHEMA, tick_records),
}


def stream_table(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None,
                 max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """A Parquet table, one file or a folder that gains files, as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")  # as a pattern, the path may also be a single file


def load(records: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append a feed's records to its bronze table, partitioned by ``ingest_date``."""
    return start(records.writeStream.format("parquet").partitionBy("ingest_date").option("path", table)
                 .option("checkpointLocation", checkpoint).outputMode("append"), every)


def load_feeds(spark: SparkSession, base: str, root: str, every: str | None = None,
               files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start the load of all three feeds from the raw tables under ``base`` into ``root``."""
    return [load(records(stream_table(spark, f"{base.rstrip('/')}/{table}.parquet", schema, files_per_batch)),
                 f"{root}/{source}", f"{root}/_checkpoints/{source}", every)
            for source, (table, schema, records) in FEEDS.items()]


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The bronze records of all three feeds."""
    first, *others = (spark.read.schema(RECORD).parquet(f"{root}/{source}") for source in FEEDS)
    for other in others:
        first = first.unionByName(other)
    return first


def stream_quote_files(spark: SparkSession, root: str, files_per_batch: int | None = None,
                       max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """New quote files below ``root`` as a stream, with the rows that ``read_quote_files`` gives."""
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return quote_fields(stream_documents(reader, root))
