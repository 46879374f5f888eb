"""Writing layers as tables that SQL clients and dashboards can query."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_COLUMN = "trade_month"


def with_month(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Add the ``yyyy-MM`` partition column of a date.

    Gold and silver tables are partitioned by month rather than by symbol: a
    month holds every symbol's bars, which keeps files large and lets date
    filters prune partitions.
    """
    return df.withColumn(MONTH_COLUMN, F.date_format(F.col(date_col), "yyyy-MM"))


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``.

    With ``mode="overwrite"`` and partition columns, only the partitions present
    in ``df`` are replaced (dynamic partition overwrite), so a refresh of some
    months leaves the others as they are. ``mode="append"`` adds files and
    never rewrites existing ones.
    """
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.save(path)


def land_raw(accepted: DataFrame, path: str) -> None:
    """Append accepted payloads, untouched, to the landing table under their ingestion date.

    Append-only: a second save of the same symbol keeps both rows; nothing is
    ever rewritten.
    """
    write_layer(accepted, path, ["ingest_date"], mode="append")


def read_layer(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a stored layer back, optionally in a given column order."""
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a stored table can be read at ``path``."""
    try:
        spark.read.format(fmt).load(path)
        return True
    except AnalysisException:
        return False


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its path object there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def write_once(df: DataFrame, folder: str, batch_id: int | str) -> bool:
    """Write a batch's rows to ``folder``/batch_id=N so that a reader sees all files at once, or none.

    The files are written beside the folder and moved into place by one rename,
    which HDFS and local disks do atomically (object stores don't). If the batch
    is there already, it stays as it is: a stream may have read it. True if it was
    written.
    """
    spark = df.sparkSession
    fs, target = file_system(spark, f"{folder}/batch_id={batch_id}")
    _, staging = file_system(spark, f"{folder}_staging/batch_id={batch_id}")
    if fs.exists(target):
        return False
    df.write.mode("overwrite").parquet(staging.toString())
    fs.mkdirs(target.getParent())
    if not fs.rename(staging, target):
        raise OSError(f"cannot move {staging} to {target}")
    return True
