"""What the fields of raw records hold: how many values of each kind, and the type that fits them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import is_object, numbers_as_text, parse_iso_date, trim_ws

KINDS = ("null", "integer", "decimal", "date", "text")


def json_fields(records: DataFrame, column: str) -> DataFrame:
    """field and value (text) of every top-level field of each record that is one JSON object."""
    fields = F.from_json(numbers_as_text(column), "map<string, string>")
    return records.where(is_object(column)).select(F.explode(fields).alias("field", "value"))


def column_fields(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """field and value of every column of each record."""
    return records.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in columns])))


def kind(value: Column) -> Column:
    """The kind of a trimmed value: null, integer, decimal, date or text."""
    return (F.when(value.isNull() | (value == ""), "null").when(value.rlike(r"^[+-]?[0-9]+$"), "integer")
            .when(value.rlike(r"^[+-]?[0-9]+\.[0-9]+$"), "decimal").when(parse_iso_date(value).isNotNull(), "date").otherwise("text"))


def field_profile(fields: DataFrame, source: str) -> DataFrame:
    """One row per field: how often it is present, its values by kind, and the narrowest type that fits.

    Counts are combined in every task before the shuffle, so a field costs one row
    per task however many records have it.
    """
    kinds = fields.select("field", kind(trim_ws("value")).alias("_kind"))
    counts = kinds.groupBy("field").agg(F.count(F.lit(1)).alias("n_present"),
                                        *[F.count_if(F.col("_kind") == k).alias(f"n_{k}") for k in KINDS])
    n = F.col("n_present") - F.col("n_null")
    fits = (F.when(n == 0, "string").when(F.col("n_integer") == n, "bigint")
            .when(F.col("n_integer") + F.col("n_decimal") == n, "decimal").when(F.col("n_date") == n, "date").otherwise("string"))
    return counts.select(F.lit(source).alias("source"), "field", "n_present", *[f"n_{k}" for k in KINDS], fits.alias("inferred_type"))
