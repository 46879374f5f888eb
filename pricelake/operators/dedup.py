"""Deduplication: one row per key, chosen by an ordering.

Implemented as a grouped ``max``/``min`` of a struct whose leading fields are
the ordering. Unlike a ``row_number`` window, the aggregate combines rows on
the map side before the shuffle, so a key that repeats a lot (a re-fetched
day, a hot symbol) costs one row per partition rather than all its copies in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[Column | str], latest: bool, copies: str | None) -> DataFrame:
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])
    agg = F.max(packed) if latest else F.min(packed)
    count = [F.count(F.lit(1)).alias(copies)] if copies else []
    picked = df.groupBy(*keys).agg(agg.alias("_w"), *count)
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest], *([copies] if copies else []))


def keep_latest(df: DataFrame, keys: list[str], order: list[Column | str], copies: str | None = None) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order`` (compared left to right).

    ``copies`` names a column that counts the rows of each key.
    """
    return _pick(df, keys, order, True, copies)


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str], copies: str | None = None) -> DataFrame:
    """One row per ``keys``: the one with the least ``order``."""
    return _pick(df, keys, order, False, copies)
