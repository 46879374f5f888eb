"""Access to the raw tables of the lake.

Each raw feed is stored as a Parquet table under one base folder. Readers
return plain DataFrames, so Catalyst prunes columns and pushes filters into the
Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import use_utc
from pricelake.sources.landing import named_time

# The raw feeds, as their jobs receive them.
RAW_TABLES = (
    "watchlist",
    "api_responses",
    "landing_files",
    "history_lines",
    "quote_snapshots",
    "tick_messages",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table under ``base``."""
    return spark.read.parquet(table_path(base, name))


# When each feed's rows arrived in the lake. For a landed file, the stamp in its name says it.
ARRIVAL_COLUMNS = {
    "api_responses": "fetched_at",
    "landing_files": "modified_at",
    "history_lines": "file_modified_at",
    "quote_snapshots": "received_at",
    "tick_messages": "enqueued_at",
}


def arrival_time(feed: str) -> Column:
    """When a feed's rows arrived; NULL for a landed file without a stamp in its name."""
    return named_time(F.col("path")) if feed == "landing_files" else F.col(ARRIVAL_COLUMNS[feed])


# Feeds whose rows carry text to parse (JSON documents, CSV lines).
PARSED_FEEDS = frozenset(ARRIVAL_COLUMNS)


# A table stored as a few large row groups is parsed by as few tasks, as Spark can't split them. This setting deals its
# rows out to so many tasks before they are parsed, which costs a shuffle. Leave it unset for tables of many files.
PARSE_TASKS_CONF = "spark.pricelake.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """A feed dealt out to as many tasks as the session's setting says; as it is without one."""
    tasks = df.sparkSession.conf.get(PARSE_TASKS_CONF, None)
    return df.repartition(int(tasks)) if tasks else df


class RawTables:
    """The raw tables under one base folder, read on first use.

    ``before`` and ``since`` keep only rows that arrived in ``[since, before)``,
    which replays the lake as it stood at a point in time (the filter is pushed
    into the Parquet scan, but for landed files, whose time is in their name).
    ``unstamped`` says whether landed files without a stamp are among them; without
    it, they are unless there is a ``before``.
    """

    def __init__(self, spark: SparkSession, base: str, before=None, since=None, unstamped: bool | None = None):
        use_utc(spark)
        self.spark = spark
        self.base = base
        self.before = before
        self.since = since
        self.unstamped = before is None if unstamped is None else unstamped

    def read(self, name: str) -> DataFrame:
        df = read_raw(self.spark, self.base, name)
        if name in ARRIVAL_COLUMNS:
            arrived = arrival_time(name)
            too = arrived.isNull() if name == "landing_files" and self.unstamped else F.lit(False)
            if self.before is not None:
                df = df.where((arrived < F.lit(self.before).cast("timestamp")) | too)
            if self.since is not None:
                df = df.where((arrived >= F.lit(self.since).cast("timestamp")) | too)
        return spread(df) if name in PARSED_FEEDS else df

    @cached_property
    def watchlist(self) -> DataFrame:
        return self.read("watchlist")

    @cached_property
    def api_responses(self) -> DataFrame:
        return self.read("api_responses")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.read("landing_files")

    @cached_property
    def history_lines(self) -> DataFrame:
        return self.read("history_lines")

    @cached_property
    def quote_snapshots(self) -> DataFrame:
        return self.read("quote_snapshots")

    @cached_property
    def tick_messages(self) -> DataFrame:
        return self.read("tick_messages")
