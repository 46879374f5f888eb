"""The corpus jobs over a folder of tables: documents, pages, labels and benchmark.

Each takes the session and the folder that holds ``<table>.parquet`` and returns
the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (
    byte_bpe,
    decontamination,
    languages,
    licences,
    near_duplicates,
    page_text,
    quality_model,
    quality_rules,
    secrets,
    sharding,
    source_divergence,
    token_counts,
    whitening,
)
from pricelake.llm.common import held_out, stored
from pricelake.session import run_dir
from pricelake.sources.raw import read_raw

RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the length and repetition limits and keep most of their lines."""
    return quality_rules.apply_rules(read_raw(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document is or names."""
    return licences.find_licences(read_raw(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those with a known language."""
    docs = read_raw(spark, folder, "documents")
    model = languages.LanguageModel(stored(languages.count_trigrams(docs.where(~held_out())), "languages"))
    found = languages.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", F.size("span_langs").alias("n_spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the three main kinds, the digest of their spans, and all spans."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan_new(docs, run_dir(spark, "secrets_ledger"))
    main = [r.kind for r in (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, main),
                        F.sha2(secrets.listed(F.filter("spans", lambda s: s["kind"].isin(main))), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of each document and of each of its lines."""
    ranks = byte_bpe.read_ranks(spark, rank_file())
    return token_counts.count_tokens(read_raw(spark, folder, "documents").select("doc_id", "text"), ranks)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and their decoded bytes, as counts and digests."""
    ranks = byte_bpe.read_ranks(spark, rank_file())
    return byte_bpe.round_trip(read_raw(spark, folder, "documents").select("doc_id", "text"), ranks)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    found = page_text.extract(read_raw(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates (similarity 0.85 or more) of each document, and which one is kept."""
    return near_duplicates.group(read_raw(spark, folder, "documents"), threshold=0.85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learnt from three quarters of the labelled ones."""
    docs = read_raw(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    measured = stored(quality_model.measure(docs), "quality_model")
    labels = read_raw(spark, folder, "labels").select("doc_id", "quality")
    model = quality_model.fit(measured.where("not held_out").join(labels, "doc_id"))
    return (measured.select("doc_id", "held_out", model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, read_raw(spark, folder, "benchmark"))
    return found.select("doc_id", "found_items", (F.size("found_items") > 0).alias("contaminated"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge from one another, and the terms that mark each."""
    return source_divergence.divergences(read_raw(spark, folder, "documents").select("lang", "source", "text"))


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the 32 components of most variance, a row per component.

    ``deviation`` is null where its exact value needs more than 64 bits.
    """
    vectors = whitening.on_grid(read_raw(spark, folder, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return (whitening.whiten(vectors, model)
            .select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there; all 16 shards have nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_raw(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                               F.lit(None).cast("int").alias("grown_shard"))
