"""The landing folder of saved daily-price documents.

Documents are saved as ``stocks/ingest_date=<yyyy-MM-dd>/<symbol>_<stamp>.json``.
The jobs accept either a table of files (path, modified_at, length, content)
or a real folder, which is read with the ``binaryFile`` listing (no content)
or as whole-text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import file_name, parse_iso_date, size_kb

# A landed file name: symbol (which may hold '_' and '.') and a UTC stamp.
NAME_PATTERN = r"^(.+)_([0-9]{8}_[0-9]{6})\.json$"
# The partition folder of a landed file.
PARTITION_PATTERN = r"(^|/)ingest_date=([^/]*)/"

BRONZE_COLUMNS = ("source", "symbol", "ingest_ts", "source_path", "payload", "ingest_date")


def is_visible(path: Column) -> Column:
    """Readers skip files whose name starts with ``_`` or ``.`` (markers, temp files)."""
    name = file_name(path)
    return ~(name.startswith("_") | name.startswith("."))


def partition_date(path: Column) -> Column:
    """The ``ingest_date`` folder of a path as a date; NULL if absent or not a real date."""
    return parse_iso_date(F.regexp_extract(path, PARTITION_PATTERN, 2))


def name_parts(path: Column) -> tuple[Column, Column]:
    """Symbol and stamp encoded in a landed file name; both NULL without a match."""
    name = file_name(path)
    matches = name.rlike(NAME_PATTERN)
    symbol = F.when(matches, F.regexp_extract(name, NAME_PATTERN, 1))
    stamp = F.when(matches, F.regexp_extract(name, NAME_PATTERN, 2))
    return symbol, stamp


def named_time(path: Column) -> Column:
    """When a landed file was ingested, by the stamp in its name; NULL without one."""
    return F.try_to_timestamp(name_parts(path)[1], F.lit("yyyyMMdd_HHmmss"))


def landing_inventory(files: DataFrame) -> DataFrame:
    """Visible landed files with name, partition date and size."""
    p = F.col("path")
    return files.where(is_visible(p)).select(
        p.alias("path"),
        file_name(p).alias("name"),
        partition_date(p).alias("ingest_date"),
        F.col("length").alias("size_bytes"),
        size_kb("length").alias("size_kb"),
        F.col("modified_at"),
    )


def partition_listing(inventory: DataFrame, ingest_date: Column | None = None) -> DataFrame:
    """Files of one partition with their size in KB and the symbol and stamp of their name.

    Without ``ingest_date``, the latest partition is listed; its date comes from a
    global aggregate (one value), joined back to the inventory.
    """
    if ingest_date is None:
        latest = inventory.agg(F.max("ingest_date").alias("_d"))
        part = inventory.join(latest, F.col("ingest_date") == F.col("_d"), "left_semi")
    else:
        part = inventory.where(F.col("ingest_date") == ingest_date)
    symbol, stamp = name_parts(F.col("name"))
    return part.select("name", "size_kb", symbol.alias("symbol"), stamp.alias("stamp"))


def bronze_rows(files: DataFrame) -> DataFrame:
    """Landed files as raw bronze rows: payload untouched, symbol and time from the name."""
    p = F.col("path")
    symbol, _ = name_parts(p)
    return files.where(is_visible(p)).select(
        F.lit("api").alias("source"),
        symbol.alias("symbol"),
        named_time(p).alias("ingest_ts"),
        p.alias("source_path"),
        F.col("content").alias("payload"),
        partition_date(p).alias("ingest_date"),
    )


def list_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """A real landing folder as a table of files, without reading their content.

    ``binaryFile`` only lists here because ``content`` is never selected. Paths
    are made relative to ``root`` so they match the names documents were saved
    under. Spark itself skips names starting with ``_`` or ``.``.
    """
    root = root.rstrip("/")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return listed.select(
        F.regexp_replace("path", r"^.*?" + _escape(root.split("://")[-1]) + "/", "").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
    )


def decoded_path(uri: Column) -> Column:
    """A file's path without percent-encoding, so ``%5EGSPC`` is ``^GSPC`` again; a plus sign stays one."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """A real landing folder as a table of files with their whole text."""
    root = root.rstrip("/")
    texts = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    return texts.select(
        F.regexp_replace(decoded_path(F.col("_metadata.file_path")), r"^.*?" + _escape(root.split("://")[-1]) + "/", "")
        .alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )


def _escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def load_lag(inventory: DataFrame, loads: DataFrame) -> DataFrame:
    """Per landing partition: files landed, files not in the bronze table yet, and the oldest of these.

    ``inventory`` has path, ingest_date and modified_at of the landed files,
    ``loads`` the log of bronze loads. A file is loaded once a batch that took it
    up was committed. Ages count from ``as_of``, a column of ``inventory``.
    """
    loaded = loads.where("committed_at is not null").select("path").distinct()
    late = F.col("_loaded").isNull()
    return (inventory.join(loaded.withColumn("_loaded", F.lit(True)), "path", "left").groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("n_landed"), F.count_if(late).alias("n_pending"),
                 F.min(F.when(late, F.col("modified_at"))).alias("oldest_pending_at"), F.max("as_of").alias("as_of"))
            .select("ingest_date", "n_landed", "n_pending", "oldest_pending_at",
                    F.floor((F.unix_micros("as_of") - F.unix_micros("oldest_pending_at")) / 1_000_000)
                    .cast("bigint").alias("oldest_age_s")))
