"""Quality rules: per-document limits and lines that a host repeats across documents.

Every line is normalised (lower case, single spaces) and hashed. A line that a
large share of the different texts of one host hold is page furniture, not
prose, and is removed; a document that loses more than ``max_removed`` of its
words that way is rejected. The limit is a share, so a host's lines are judged
alike however many of its texts are there. Copies of one text count once, so a
document isn't rejected for having been copied.
"""

from __future__ import annotations

from collections import Counter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import WORD, map_texts, stored

SYMBOLS = "#*$%&|<>"


def line_hash(line: str) -> int:
    """The signed 64-bit hash of a line in lower case with single spaces."""
    return xxhash.xxh64_intdigest(" ".join(line.lower().split())) - 2**63


def measure(text: str | None) -> tuple:
    """Counts of one text, its hash, and its lines with a word: their hashes and word counts."""
    text = text or ""
    words = WORD.findall(text)
    seen: set[str] = set()
    dup_lines, hashes, sizes = 0, [], []
    for line in text.split("\n"):
        if n := len(WORD.findall(line)):
            dup_lines += line in seen
            seen.add(line)
            hashes.append(line_hash(line))
            sizes.append(n)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), dup_lines, repeated_words(words),
            xxhash.xxh64_intdigest(text) - 2**63, hashes, sizes)


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0  # covered: the first word not counted yet
    for k, window in enumerate(windows):
        if counts[window] > 1:
            total += k + 3 - max(k, covered)
            covered = k + 3
    return total


def apply_rules(docs: DataFrame, host: str = "source", max_texts: int = 10, max_removed: float = 0.5,
                min_words: int = 50, max_repeated: float = 0.5, max_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text`` and ``host`` are read) with its verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under ``min_words`` words, or more than
    ``max_repeated`` of them in repeated windows), kept, removed_words, and
    removed_lines (positions among the lines that have a word, from 0). A line is
    removed if more than ``max_share`` of the host's different texts hold it, and
    more than ``max_texts`` of them, since a share of a few texts says little.
    A null or empty text has no words and fails; documents without a host form
    one host. Repeated rows each get their row.
    """
    measured = map_texts(
        docs.select("doc_id", F.col(host).alias("host"), "text"), "text", lambda: measure,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "text_hash long, lines array<long>, line_words array<int>")
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()), "quality_rules")
    lines = measured.select("row", "host", "text_hash",
                            F.posexplode(F.arrays_zip("lines", "line_words")).alias("position", "line"))
    lines = lines.select("row", "host", "text_hash", "position", F.col("line.lines").alias("line"),
                         F.col("line.line_words").alias("words"))
    sizes = (measured.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("texts"))
             .select(F.col("host").alias("of_host"), "texts"))
    frequent = (lines.select("host", "line", "text_hash").distinct()
                .groupBy("host", "line").count().where(F.col("count") > max_texts)
                .join(sizes, F.col("host").eqNullSafe(F.col("of_host"))).where(F.col("count") > max_share * F.col("texts"))
                .select("of_host", F.col("line").alias("of_line")))
    removed = (lines.join(frequent, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line")))
               .groupBy("row").agg(F.sum("words").alias("removed_words"),
                                   F.sort_array(F.collect_list("position")).alias("removed_lines")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    removed_words = F.coalesce("removed_words", F.lit(0))
    return (measured.drop("lines", "line_words").join(removed, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (removed_words <= max_removed * F.col("n_words"))).alias("kept"),
                    removed_words.alias("removed_words"),
                    F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))


def remove_lines(text: str | None, positions: list[int]) -> str:
    """``text`` without the lines at ``positions``, counted among the lines that have a word."""
    gone, k, left = set(positions), -1, []
    for line in (text or "").split("\n"):
        k += (has_word := WORD.search(line) is not None)
        if not (has_word and k in gone):
            left.append(line)
    return "\n".join(left)
