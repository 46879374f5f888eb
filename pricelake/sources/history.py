"""Vendor history CSV files, one row per line.

Lines arrive with a header, byte-order marks, ``\\r`` line ends, blank lines,
short lines and quoted fields holding thousand separators. Parsing is a
column expression over each line, so it runs in the scan's stage with no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import blank_to_null, trim_ws
from pricelake.functions.once import evaluate_once
from pricelake.sources.landing import decoded_path

# Column order of the vendor's history files.
HISTORY_FIELDS = ("symbol", "trade_date", "open", "high", "low", "close", "volume")

# One field followed by its comma: a double-quoted field (which may hold
# commas) or a run of anything but a comma.
_FIELD = r'("[^"]*"|[^,]*),'


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r"^\uFEFF", "")


def _unquote(field: Column) -> Column:
    t = trim_ws(field)
    return blank_to_null(F.regexp_replace(t, r'^"(.*)"$', "$1"))


def parse_history_lines(lines: DataFrame, fields: tuple[str, ...] = HISTORY_FIELDS) -> DataFrame:
    """Text fields of each data line, flagging lines with the wrong number of fields.

    The header (line 1 of each file) and lines that are empty once cleaned are
    left out. ``fields`` names the file's columns in order (the standard
    layout by default); ``corrupt_record`` holds the cleaned line when its
    field count differs; missing fields are NULL and extra ones dropped.
    """
    cleaned = lines.withColumn("line", clean_line(F.col("line")))
    kept = cleaned.where((F.col("line_no") != 1) & (trim_ws("line") != ""))
    pieces = F.regexp_extract_all(F.concat(F.col("line"), F.lit(",")), F.lit(_FIELD), 1)
    split = evaluate_once(kept, pieces.alias("_f"))
    with_fields = evaluate_once(
        split, *[_unquote(F.get(F.col("_f"), i)).alias(f"_v{i}") for i in range(len(fields))])
    return with_fields.select(
        "file_path",
        "line_no",
        *[F.col(f"_v{i}").alias(name) for i, name in enumerate(fields)],
        F.when(F.size("_f") != len(fields), F.col("line")).alias("corrupt_record"),
        "file_modified_at",
    )


def read_history_folder(spark: SparkSession, root: str) -> DataFrame:
    """A real folder of history CSV files as one row per line.

    Whole files are read so that line numbers are exact; each file is one task's
    work and files are small (one symbol each).
    """
    texts = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    exploded = texts.select(
        decoded_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("_pos", "line"),
    )
    # A final newline leaves one empty trailing piece, which is not a line.
    return exploded.select(
        "file_path",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
        "file_modified_at",
    )
