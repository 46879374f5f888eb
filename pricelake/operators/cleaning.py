"""Generic silver cleaning steps: typing by schema, null policies, processing stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType, StructType, TimestampType

from pricelake.functions import blank_to_null, parse_decimal, parse_iso_date, parse_whole


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Give text columns the types of ``schema``; unparsable values become NULL.

    Decimals accept plain numerals only, integers whole numbers (a zero
    fraction counts), dates real ``yyyy-MM-dd`` dates and timestamps ISO
    instants; strings are trimmed, blank becoming NULL. Columns not in
    ``schema`` pass through.
    """
    out = []
    fields = {f.name: f.dataType for f in schema.fields}
    for c in df.columns:
        t = fields.get(c)
        col = F.col(c)
        if t is None:
            out.append(col)
        elif isinstance(t, DecimalType):
            out.append(parse_decimal(col, t).alias(c))
        elif isinstance(t, IntegralType):
            out.append(parse_whole(col).cast(t).alias(c))
        elif isinstance(t, DateType):
            out.append(parse_iso_date(col).alias(c))
        elif isinstance(t, TimestampType):
            out.append(col.cast("string").try_cast(t).alias(c))
        elif isinstance(t, StringType):
            out.append(blank_to_null(col).alias(c))
        else:
            out.append(col.try_cast(t).alias(c))
    return df.select(*out)


def handle_nulls(df: DataFrame, policy: dict[str, object], keys: tuple[str, ...] = ("symbol",),
                 order_by: str = "trade_date") -> DataFrame:
    """Apply a per-column null policy.

    ``policy`` maps a column to ``"drop"`` (drop rows where it is NULL),
    ``"carry"`` (the latest earlier non-NULL value of the same ``keys``, by
    ``order_by``; batch only) or a fill value. Filling is opt-in, since a filled
    volume would hide a failed ``volume_present`` rule.
    """
    drop = [c for c, p in policy.items() if p == "drop"]
    carry = [c for c, p in policy.items() if p == "carry"]
    fill = {c: p for c, p in policy.items() if p not in ("drop", "carry")}
    out = df.na.drop(subset=drop) if drop else df
    if carry:
        w = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
        out = out.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in carry else F.col(c)
                           for c in out.columns])
    return out.na.fill(fill) if fill else out


def stamp_processed(df: DataFrame, at=None) -> DataFrame:
    """Add ``processed_timestamp``: when the job ran, or a fixed instant (as in tests)."""
    ts = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("processed_timestamp", ts)
