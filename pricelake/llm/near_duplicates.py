"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles. One hash per shingle gives the whole
signature: the hash's value range is cut into bins, and a bin keeps its smallest
value. Empty bins borrow from a bin that a fixed random sequence names, so two
equal sets borrow alike and the share of equal bins still estimates the
similarity. Documents that agree in a band of bins meet in a bucket. A bucket
gives one candidate edge per member, to its centre, so the number of candidates
grows with the documents and not with the pairs. Candidates are confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import ASCII_LOWER, WORD, drop_built, map_texts, slices, stored
from pricelake.llm.components import connected

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``size`` words; of all its words if it has fewer."""
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = mix(out * MIX[0] + hashes[k:k + len(out)])
    return np.unique(out)


class Signer:
    """One-permutation signatures of ``bands`` times ``rows`` bins and their band keys."""

    def __init__(self, bands: int, rows: int, seed: int = 11):
        self.bands, self.rows, bins = bands, rows, bands * rows
        self.edges = (np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins))
        self.donors = np.random.default_rng(seed).integers(0, bins, (bins, 4 * bins))
        self.numbers = np.arange(bands, dtype=np.uint64)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """The smallest hash of each bin; ``hashes`` is sorted and not empty."""
        first = np.searchsorted(hashes, self.edges)
        full = np.diff(first, append=len(hashes)) > 0
        values = hashes[np.minimum(first, len(hashes) - 1)]
        empty = np.nonzero(~full)[0]
        if len(empty):
            offers = full[self.donors[empty]]
            donor = self.donors[empty, offers.argmax(axis=1)]
            donor = np.where(offers.any(axis=1), donor, np.nonzero(full)[0][0])
            values[empty] = values[donor]
        return values

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """One key per band."""
        values = self.signature(hashes).reshape(self.bands, self.rows)
        out = self.numbers.copy()
        for k in range(self.rows):
            out = mix(out * MIX[0] + values[:, k])
        return out.view(np.int64)


def sign(docs: DataFrame, bands: int, rows: int, size: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles, shingle_set (a digest of the whole set, null if empty), band keys."""

    def make():
        signer = Signer(bands, rows)

        def compute(text: str | None) -> tuple:
            found = shingles(text, size)
            if not len(found):
                return 0, None, []
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), signer.keys(found)

        return compute

    return map_texts(docs.select("doc_id", "text"), "text", make, "n_shingles long, shingle_set binary, bands array<bigint>")


def star_edges(classes: DataFrame) -> DataFrame:
    """Candidate edges (centre, member) between the ids that share a band key, one per member and bucket.

    The centre of a bucket is the member with the most company in all its
    buckets: in a group of copies, the one that the others were made from.
    """
    members = classes.select("id", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("company")).where("company > 1")
    members = stored(members.join(sizes, "key"), "near_duplicates")
    company = members.groupBy("id").agg(F.sum("company").alias("total"))
    centres = (members.join(company, "id").groupBy("key")
               .agg(F.max(F.struct("total", (-F.col("id")).alias("id"))).alias("first"))
               .select("key", (-F.col("first.id")).alias("centre")))
    return members.join(centres, "key").where("id != centre").select("centre", F.col("id").alias("member")).distinct()


def confirm(edges: DataFrame, docs: DataFrame, threshold: float, size: int = 5) -> DataFrame:
    """The edges whose documents have a similarity of ``threshold`` or more on their full shingle sets, as a and b."""
    texts = docs.select("doc_id", "text")
    pairs = (edges.join(texts.select(F.col("doc_id").alias("member"), F.col("text").alias("text_b")), "member")
             .join(texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("text_a")), "centre")
             .select("centre", "member", "text_a", "text_b"))
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_built()
        last, a = None, None
        for batch in slices(batches, 250):
            kept = []
            for text_a, text_b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if a is None or text_a != last:
                    last, a = text_a, shingles(text_a, size)
                b = shingles(text_b, size)
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def group(docs: DataFrame, threshold: float = 0.8, bands: int = 24, rows: int = 6, size: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id that links of ``threshold`` or more
    reach; the document that has it is kept. Documents without words link with
    nothing. Rows with one doc_id count as one document. A row without a doc_id
    links with nothing and is kept.
    """
    signed = stored(sign(docs, bands, rows, size), "near_duplicates")
    known = signed.where("doc_id is not null and shingle_set is not null")
    classes = stored(known.groupBy("shingle_set").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")),
                     "near_duplicates")
    links = confirm(star_edges(classes), docs, threshold, size)
    # Rows with one doc_id but different texts link their classes.
    members = known.join(classes.select("shingle_set", "id"), "shingle_set").select("doc_id", "id")
    repeated = members.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b")
    same = members.join(repeated.select("doc_id", "a"), "doc_id").select("a", F.col("id").alias("b")).where("a != b")
    components = connected(links.union(same))
    found = (classes.select("shingle_set", "id").join(components, "id", "left")
             .select(F.col("shingle_set").alias("of_set"), F.coalesce("component", "id").alias("component")))
    linked = (signed["shingle_set"] == found["of_set"]) & signed["doc_id"].isNotNull()
    return (signed.join(found, linked, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one(docs: DataFrame, threshold: float = 0.8, **options: int) -> DataFrame:
    """``docs`` without near-duplicates: of each group, one row of the document with the smallest doc_id.

    Rows with a doc_id that no other row has need no comparison; of repeated
    ones, the row with the smallest text digest stays. Rows without a doc_id stay.
    """
    grouped = group(docs, threshold, **options)
    removed = grouped.where("not kept").select(F.col("doc_id").alias("_id")).distinct()
    kept = docs.join(removed, F.col("doc_id") == F.col("_id"), "left_anti")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
