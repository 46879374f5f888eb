"""From raw documents to token ids: the stages of a training corpus in order.

Each stage takes what the one before it kept and returns documents again, apart
from the last, which returns tokens. ``run`` stores every stage's result, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import byte_bpe, decontamination, languages, near_duplicates, secrets
from pricelake.llm.common import held_out, stored
from pricelake.llm.queries import rank_file
from pricelake.session import run_dir
from pricelake.sources.raw import read_raw

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language, which have no letters. Text in several languages is kept."""
    model = languages.LanguageModel(stored(languages.count_trigrams(docs.where(~held_out())), "languages"))
    found = languages.identify(docs.withColumn("whole", F.col("text")), model)
    return found.where("lang_pred != 'und'").withColumnRenamed("whole", "text").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs, threshold=0.8).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_items(docs, read_raw(spark, folder, "benchmark"))
    return found.where(F.size("found_items") == 0).select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark and count the characters anew."""
    found = secrets.scan_new(docs, run_dir(spark, "secrets_ledger"))
    return (found.withColumn("text", secrets.redact(F.col("text"), F.col("spans")))
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document: doc_id, lang, source, n_tokens, ids."""
    found = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), byte_bpe.read_ranks(spark, rank_file()))
    return found.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_raw(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
