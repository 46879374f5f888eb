"""Tables that SQL clients find under fixed names.

A table is published by writing it whole to a new version folder and then
pointing its name there, so a reader sees the old rows or the new ones, never a
mixture. The name is a view in Spark's catalog. With a shared metastore, every
client has it at once; a session without one calls ``attach``, which finds the
newest complete version of each table by its folder:
``<warehouse>/<schema>/<table>/version=<n>``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.sinks import MONTH_COLUMN, file_system, with_month

_VERSION = re.compile(r"/([^/]+)/([^/]+)/version=([0-9]+)(?:/_SUCCESS)?$")


def _found(spark: SparkSession, pattern: str) -> list[tuple[str, str, int]]:
    """Schema, table and version of the paths that match a pattern."""
    fs, path = file_system(spark, pattern)
    return [(m[1], m[2], int(m[3])) for status in fs.globStatus(path) or [] if (m := _VERSION.search(status.getPath().toString()))]


def _name(spark: SparkSession, warehouse: str, schema: str, table: str, version: int) -> None:
    path = f"{warehouse}/{schema}/{table}/version={version}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{warehouse}/{schema}'")
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{table}` AS SELECT * FROM parquet.`{path}`")


def publish(df: DataFrame, name: str, warehouse: str, date_column: str) -> DataFrame:
    """Replace the table ``name`` (schema.table) by the rows of ``df``, partitioned by month, and read it by that name.

    Folders of earlier versions stay, for queries that still read them; delete
    them when none does.
    """
    spark = df.sparkSession
    schema, table = name.split(".")
    taken = [n for *_, n in _found(spark, f"{warehouse}/{schema}/{table}/version=*")]
    version = max(taken, default=0) + 1
    with_month(df, date_column).write.partitionBy(MONTH_COLUMN).parquet(f"{warehouse}/{schema}/{table}/version={version}")
    _name(spark, warehouse, schema, table, version)
    return spark.table(name)


def attach(spark: SparkSession, warehouse: str) -> list[str]:
    """Give a session the names of all tables published in ``warehouse``; returns them."""
    newest: dict[tuple[str, str], int] = {}
    for schema, table, version in _found(spark, f"{warehouse}/*/*/version=*/_SUCCESS"):
        newest[schema, table] = max(version, newest.get((schema, table), 0))
    for (schema, table), version in newest.items():
        _name(spark, warehouse, schema, table, version)
    return sorted(f"{schema}.{table}" for schema, table in newest)
