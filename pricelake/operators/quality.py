"""Data-quality rules (expectations) for silver tables.

A rule is a named boolean expression; a NULL result fails, so a missing or
unparsable value never passes by accident. ``apply_expectations`` evaluates
all rules in one projection and splits the rows in two filters over the same
input, ``expectation_report`` counts them in one aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named expectation; ``check`` is true when a row passes."""

    name: str
    check: Column

    def passes(self) -> Column:
        return F.coalesce(self.check, F.lit(False))


def price_positive(*cols: str) -> Rule:
    """Every price column is present and greater than zero."""
    cols = cols or ("price",)
    check = F.lit(True)
    for c in cols:
        check = check & (F.col(c) > 0)
    return Rule("price_positive", check)


def volume_present(col: str = "volume") -> Rule:
    """Volume is present; zero passes."""
    return Rule("volume_present", F.col(col).isNotNull())


def symbol_present(col: str = "symbol") -> Rule:
    """Symbol is present."""
    return Rule("symbol_present", F.col(col).isNotNull())


def price_rules(*price_cols: str) -> list[Rule]:
    """The three silver rules, in the order failures are listed."""
    return [price_positive(*price_cols), volume_present(), symbol_present()]


def failed_rules(rules: list[Rule]) -> Column:
    """Names of the failing rules, in rule order."""
    none = F.array_compact(F.array().cast("array<string>"))
    # Most rows pass them all, which is seen without building a list.
    return F.when(reduce(and_, (r.passes() for r in rules)), none).otherwise(
        F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules])))


def apply_expectations(df: DataFrame, rules: list[Rule], action: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, quarantined); quarantined rows carry ``failed_rules``.

    ``action``: ``drop`` keeps only passing rows; ``warn`` keeps every row (the
    quarantine still lists failures); ``fail`` raises at run time on the first
    failing row.
    """
    flagged = df.withColumn("failed_rules", failed_rules(rules))
    bad = F.size("failed_rules") > 0
    quarantined = flagged.where(bad)
    if action == "drop":
        kept = flagged.where(~bad)
    elif action == "warn":
        kept = flagged
    elif action == "fail":
        kept = flagged.where(
            F.when(bad, F.raise_error(F.concat(F.lit("expectation failed: "),
                                                F.array_join("failed_rules", ","))))
            .otherwise(F.lit(True))
        )
    else:
        raise ValueError(f"unknown action {action!r}")
    return kept.drop("failed_rules"), quarantined


def expectation_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Passes and failures per rule over the checked rows, in one aggregate."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n_checked"),
        *[F.count_if(~r.passes()).alias(f"f{i}") for i, r in enumerate(rules)],
    )
    stacked = ", ".join(f"'{r.name}', f{i}" for i, r in enumerate(rules))
    per_rule = counts.selectExpr("n_checked", f"stack({len(rules)}, {stacked}) as (rule, n_failed)")
    return per_rule.select(
        "rule",
        "n_checked",
        (F.col("n_checked") - F.col("n_failed")).alias("n_passed"),
        F.col("n_failed").cast("bigint").alias("n_failed"),
        F.when(F.col("n_checked") > 0, F.col("n_failed") / F.col("n_checked")).alias("failure_rate"),
    )
