"""Secret scanning of every version of every document, each different text once.

Texts are addressed by their SHA-256 digest. A ledger records which text was
scanned by which version of the rules and what was found. A run scans only texts
that the ledger doesn't have for the current rules, and its findings are joined
back to every document and version with that text. All steps are DataFrame
functions.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.once import evaluate_once
from pricelake.llm.common import quoted, stored
from pricelake.session import lasting_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the matches of ``pattern`` whose ``group`` has ``length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


ASSIGN = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", length=18)
HEX = Rule("hex", r"[0-9a-f]+", length=16)
# From the line that begins a key to the one that ends it, whatever lies between: headers of encrypted keys, or line
# ends written as a backslash and n. A key that was cut off goes to the end of the text.
PRIVATE_KEY = Rule("private_key", r"-----BEGIN (?:[A-Z0-9]{1,20} ){0,3}PRIVATE KEY(?: BLOCK)?-----(?s:.*?)"
                                  r"(?:-----END (?:[A-Z0-9]{1,20} ){0,3}PRIVATE KEY(?: BLOCK)?-----|\z)")
RULES = (
    ASSIGN, ACCESS, HEX,
    PRIVATE_KEY,
    Rule("service_token", r"\b(?:gh[pousr]_|xox[abprs]-|sk-)[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob string, rules_version string, spans {SPANS}"


def address(text: Column) -> Column:
    """The digest that a text is known by; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def spans(rule: Rule, rank: int, text: Column, matches: Column) -> Column:
    """The spans of a rule's ``matches`` in ``text``, from the lengths of the matches and of the gaps between them."""
    gaps = F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(matches.alias("m"), F.slice(gaps, 1, F.size(matches)).alias("g"))
    if rule.group:
        parts = F.arrays_zip(matches.alias("m"), F.slice(gaps, 1, F.size(matches)).alias("g"),
                             F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("v"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["g"])
        end = begin + F.length(part["m"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        long_enough = F.length(part["v"] if rule.group else part["m"]) >= rule.length
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(done["found"], F.array(span).cast(SPANS)))
                        .otherwise(done["found"]).alias("found"))

    return F.when(F.size(matches) == 0, F.array().cast(SPANS)).otherwise(F.aggregate(parts, start, step)["found"])


# Changes with any rule, and with the code that finds their spans.
RULES_VERSION = hashlib.sha256(f"{RULES} {inspect.getsource(spans)}".encode()).hexdigest()[:16]


def scan(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
         rules_version: str = RULES_VERSION) -> DataFrame:
    """New ledger rows (blob, rules_version, spans) for the texts that ``ledger`` lacks for these rules.

    ``versions`` has a row per document version with its ``text``. Each span has
    start, rank (the place of its rule), kind and end; positions are code points,
    the end exclusive. Spans are sorted by start, then rank.
    """
    blobs = versions.select(address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == rules_version).select("blob"), "blob", "left_anti")
    # A run that is too short for its rule is no match of the longer pattern either, unless a group decides.
    found = evaluate_once(blobs, *[
        F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias(f"m{k}") for k, r in enumerate(rules)])
    every = F.concat(*[spans(r, k, F.col("text"), F.col(f"m{k}")) for k, r in enumerate(rules)])
    return found.select("blob", F.lit(rules_version).alias("rules_version"), F.array_sort(every).alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION) -> DataFrame:
    """``versions`` with the ``spans`` that the ledger has for each text; an array without elements if none."""
    # Two runs at the same time may have scanned one text. Both columns are the key, so that the join below has its own
    # shuffle, which Spark can split for a text with many copies.
    found = (ledger.where((F.col("rules_version") == rules_version) & (F.size("spans") > 0))
             .dropDuplicates(["blob", "rules_version"])
             .select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")))
    kept = [c for c in versions.columns if c != "spans"]
    return (versions.select(*map(quoted, kept), address(F.col("text")).alias("_of")).join(found, F.col("_of") == F.col("_blob"), "left")
            .select(*map(quoted, kept), F.coalesce("_spans", F.array().cast(SPANS)).alias("spans")))


def scan_all(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan what is new, and return ``versions`` with their ``spans`` and the ledger with the new rows."""
    new = stored(scan(versions, ledger), "secrets")
    whole = new if ledger is None else ledger.unionByName(new)
    return findings(versions, whole), whole


def kept_ledger(spark: SparkSession) -> str:
    """The folder of the ledger that scheduled runs share."""
    return f"{lasting_dir(spark)}/pricelake/secrets_ledger"


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows of all runs so far."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{folder}/*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new(versions: DataFrame, folder: str) -> DataFrame:
    """``versions`` with their ``spans``, scanning only texts that the ledger in ``folder`` lacks.

    Each run adds its rows in a folder of its own, so runs at the same time don't
    disturb each other. Scheduled runs pass ``kept_ledger``.
    """
    spark = versions.sparkSession
    ledger, added = read_ledger(spark, folder), f"{folder}/{uuid.uuid4().hex}"
    scan(versions, ledger).write.parquet(added)
    return findings(versions, ledger.unionByName(spark.read.schema(LEDGER).parquet(added)))


def merge_ledger(spark: SparkSession, folder: str, into: str) -> None:
    """Write the ledger in ``folder`` to the new folder ``into`` as few files, one row per text and version of the rules.

    Later runs go on with the new folder; the old one can then be deleted.
    """
    merged = read_ledger(spark, folder).dropDuplicates(["blob", "rules_version"])
    merged.write.parquet(f"{into}/{uuid.uuid4().hex}")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of each span, or of each group of spans that overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["text"])
                        .otherwise(F.concat(done["text"], gap, F.lit(mark))).alias("text"))

    done = F.aggregate(spans, start, step)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
