"""Evaluate expensive expressions exactly once per row.

Catalyst pushes filters below projections by substituting each column with
its defining expression, and splits ``from_json`` into one parse per field
read. For parsers (JSON, CSV splitting) that turns one parse per row into
one per predicate and field. Columns produced by a ``Generate`` node are new
attributes that no filter can be rewritten through, so emitting the parsed
values from ``inline(array(struct(...)))`` evaluates them once; everything
above refers to the attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df`` with ``cols`` appended, each evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*cols))))
