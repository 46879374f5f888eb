"""How far the sources of each language differ in the words they use.

A term has a share in every source, in billionths and smoothed by one count. The
divergence of one source from another adds up (p - q)^2 / q over all terms that
the language keeps. Most terms are missing in most sources, where their share is
the same for all. So each pair starts from the divergence of two sources without
words and is corrected: for a term in one of them, by how often the source has
each count; for a term in both, by a frequent-pattern tree. It holds the row of a
term as a path through the sources that have it. Terms with equal beginnings share
the path, and each pair of a node and one above it is corrected once for all.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.common import stored

# In UTF-8, after A-Z became small: letters, and all bytes of characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^a-z\x80-\xff]")
PIECE = 2**20  # bytes of a text whose terms are held at a time

BILLION = 1_000_000_000


def count_terms(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """Occurrences (n) and documents (docs) of each term: lang, source, term, n, docs.

    Every group of a language and a source also has a row with a null term, so
    that one without terms isn't lost. A task keeps up to ``most`` terms before it
    passes their counts on; a group may have several rows per term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def emptied() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in found.items():
                terms = [*n, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array([*n.values(), 0], pa.int64()),
                     pa.array([*map(in_docs.__getitem__, n), 0], pa.int64())], names=["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n, in_docs = found[lang, source]
                text, start, seen = text.lower(), 0, set()
                while start < len(text):
                    gap = NO_TERM.search(text, start + PIECE)
                    end = gap.start() if gap else len(text)
                    terms = TERM.findall(text, start, end)
                    n.update(terms)
                    seen.update(terms)
                    start = end
                in_docs.update(seen)
            if sum(len(n) for n, _ in found.values()) > most:
                yield from emptied()
        yield from emptied()

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term with ``n`` of ``total`` occurrences, in billionths, counting each of ``terms`` once more."""
    part = (n + 1).cast("decimal(20,0)") * BILLION
    return F.call_function("div", part, (total + terms).cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    """What a term of share ``p`` adds to the divergence from a source where it has the share ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def tree_corrections(paths: DataFrame) -> DataFrame:
    """For terms that two sources share: how far the start value of their pair is off (lang, source, item, value).

    ``paths`` has lang, path (source, p and absent, the share of a missing term,
    for each source of the term, in the order of sources) and n, how many terms have this path.
    Sorted paths visit the tree branch by branch, so only one branch is in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[tuple[str, str]] = []
        numbers: dict[tuple[str, str], int] = {}
        branch: list[tuple[int, int, int]] = []  # group, p, absent
        times: list[int] = []  # how many terms pass through each node
        pairs: list[list] = [[], [], []]  # nodes above, nodes, times

        def number(group: tuple[str, str]) -> int:
            if group not in numbers:
                numbers[group] = len(names)
                names.append(group)
            return numbers[group]

        def leave(depth: int) -> None:
            while len(branch) > depth:
                node, n = branch.pop(), times.pop()
                if branch:
                    times[-1] += n
                    pairs[0] += branch
                    pairs[1] += repeat(node, len(branch))
                    pairs[2] += repeat(n, len(branch))

        def summed() -> pa.RecordBatch:
            above, node = (np.array(side, dtype=np.int64).reshape(-1, 3).T for side in pairs[:2])
            n = np.array(pairs[2], dtype=np.int64)
            sides = [(above, node), (node, above)]
            values = np.concatenate([n * correction(a, b) for a, b in sides])
            keys = np.concatenate([a[0] * len(names) + b[0] for a, b in sides])
            order = np.argsort(keys, kind="stable")
            keys, firsts = np.unique(keys[order], return_index=True)
            values = np.add.reduceat(values[order], firsts) if len(keys) else values
            found = [(names[k // len(names)], names[k % len(names)][1]) for k in keys.tolist()]
            for side in pairs:
                side.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([g[0] for g, _ in found], pa.string()), pa.array([g[1] for g, _ in found], pa.string()),
                 pa.array([item for _, item in found], pa.string()), pa.array(values)], names=["lang", "source", "item", "value"])

        for batch in batches:
            for lang, path, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                path = [(number((lang, e["source"])), e["p"], e["absent"]) for e in path]
                shared = 0
                while shared < min(len(path), len(branch)) and path[shared] == branch[shared]:
                    shared += 1
                leave(shared)
                branch += path[shared:]
                times += [0] * (len(path) - shared)
                times[-1] += n
                if len(pairs[2]) > 500_000:
                    yield summed()
        leave(0)
        if pairs[2]:
            yield summed()

    return paths.select("lang", "path", "n").mapInArrow(run, "lang string, source string, item string, value long")


def correction(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What terms add to the divergence of ``a`` from ``b``, beyond the corrections for each alone.

    Both have the rows group, p and absent. Sums of these stay below 2^63: the
    shares of a source add up to about a billion.
    """
    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    return gap(a[1], b[1]) - gap(a[1], b[2]) - gap(a[2], b[1]) + gap(a[2], b[2])


def divergences(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """What sets each source of a language apart: lang, source, part, item, value, rank.

    Part ``pair`` ranks all other sources of the language by how far the source
    diverges from them. Part ``term`` ranks the ``top_terms`` terms that the source
    uses more than its language does. A language keeps the terms of at least
    ``min_docs`` of its documents. Null text, lang or source count as empty; a
    source without terms has pairs, and a language without kept terms gives 0.
    """
    counts = (count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    rows = stored(counts.groupBy("lang", "term")
                  .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found"))
                  .where((F.col("docs") >= min_docs) | F.col("term").isNull()), "source_divergence")
    terms = rows.where("term is not null")
    each = rows.select("lang", "term", "total", F.inline("found"))
    langs = rows.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("total").alias("lang_total"))
    sizes = stored(each.groupBy("lang", "source").agg(F.sum("n").alias("source_total")).join(langs, "lang")
                   .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("source_total"), F.col("terms")))),
                   "source_sizes")
    used = each.where("term is not null").join(sizes, ["lang", "source"]).withColumn(
        "p", share(F.col("n"), F.col("source_total"), F.col("terms")))

    q = share(F.col("total"), F.col("lang_total"), F.col("terms"))
    marked = used.withColumn("q", q).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                          gap(F.col("p"), F.col("q")).alias("value"))

    def other(df: DataFrame) -> DataFrame:
        """``df`` with every other source of the language as item, and the share there of a missing term."""
        items = sizes.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
        return df.join(items, "lang").where("source != item")

    exact = "decimal(38,0)"
    absent, item_absent, p, n = map(F.col, ("absent", "item_absent", "p", "n"))
    start = other(sizes).select("lang", "source", "item",
                                F.coalesce(gap(absent, item_absent).cast(exact) * F.col("terms"), F.lit(0)).cast(exact).alias("value"))
    alone = other(used.groupBy("lang", "source", "p", "absent").agg(F.count("*").alias("n")))
    here = alone.select("lang", "source", "item", ((gap(p, item_absent) - gap(absent, item_absent)).cast(exact) * n).cast(exact).alias("value"))
    there = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                         ((gap(item_absent, p) - gap(item_absent, absent)).cast(exact) * n).cast(exact).alias("value"))
    paths = (used.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "absent"))).alias("path"))
             .where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("n")))
    shared = tree_corrections(paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"))
    pairs = (start.union(here).union(there).union(shared.withColumn("value", F.col("value").cast(exact)))
             .groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))
