"""Shards of nearly equal size, found by counting instead of by sampling.

Rows are ordered by the hash of their id. The keys that cut this order into
shards are searched by a histogram sort: every round counts the exact bytes below
a set of probe keys over all rows and sets the next probes around the cuts that
are still too far off. Then each row goes to its place in one exchange.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.common import quoted, stored

# Keys are 64-bit hashes.
LOWEST, BEYOND = -2**63, 2**63


def bytes_below(keys: DataFrame, probes: list[int]) -> list[int]:
    """For each of the sorted ``probes``: the bytes of all rows with a smaller key.

    ``keys`` has the long columns key and size. Each task adds up its rows between
    two probes; only these sums are exchanged.
    """
    edges = np.array(probes, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(edges) + 1, dtype=np.int64)
        for batch in batches:
            key, size = (c.to_numpy() for c in batch.columns)
            np.add.at(sums, np.searchsorted(edges, key, side="right"), size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "size"])

    counted = (keys.select("key", "size").mapInArrow(run, "place long, size long")
               .groupBy("place").agg(F.sum("size").alias("size")).collect())
    between = np.zeros(len(edges) + 1, dtype=np.int64)
    for r in counted:
        between[r["place"]] = r["size"]
    return np.cumsum(between)[:-1].tolist()


def find_cuts(keys: DataFrame, shards: int, tolerance: float = 0.001, probes: int = 64) -> list[int]:
    """The first key of every shard but the first, so that shards have equal bytes.

    A cut is good enough once it is within ``tolerance`` of a shard's share of the
    place it should have, or if no other key lies between. Each round narrows the
    range of a cut ``probes`` times.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total")).first()["total"]
    targets = [total * k // shards for k in range(1, shards)]
    below = {LOWEST: 0, BEYOND: total}
    while True:
        known = sorted(below)
        sums = [below[k] for k in known]
        cuts, new = [], set()
        for target in targets:
            place = min(bisect_right(sums, target), len(known) - 1)
            low, high = known[place - 1], known[place]
            off = {low: target - below[low], high: below[high] - target}
            nearest = min(off, key=off.get)
            cuts.append(nearest)
            if off[nearest] > tolerance * total / shards and high - low > 1:
                new.update(low + (high - low) * k // (probes + 1) for k in range(1, probes + 1))
        new -= below.keys()
        if not new:
            return cuts
        new = sorted(new)
        below.update(zip(new, bytes_below(keys, new), strict=True))


def assign_shards(docs: DataFrame, size: str = "size", ids: tuple[str, ...] = ("doc_id",), shards: int = 16,
                  tolerance: float = 0.001, rows_per_task: int = 50_000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    ``size`` names the column of each row's bytes, not null; ``ids`` those that
    tell rows apart. Rows with equal ids follow one another, ordered by their
    size. One row can't be cut, so a shard may be off by one row's size; an empty
    table stays empty. A column named shard or slot is replaced. A shard is
    sorted in pieces of about ``rows_per_task`` rows, however large it is.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.xxhash64(*map(quoted, ids))
    keys = stored(docs.select(key.alias("key"), F.col(quoted(size)).cast("long").alias("size")), "shard_keys")
    cuts = find_cuts(keys, shards, tolerance)
    bits = max(6, math.ceil(math.log2(max(keys.count(), 1) / rows_per_task)))

    def place(key: Column) -> list[Column]:
        starts = F.array(*[F.lit(c) for c in cuts if c < BEYOND]).cast("array<bigint>")
        # The first bits of a key tell its piece: pieces of a shard lie in the order of their keys.
        return [F.size(F.filter(starts, lambda s: s <= key)).alias("_shard"), F.shiftright(key, 64 - bits).alias("_piece")]

    earlier = Window.partitionBy("_shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (keys.select(*place(F.col("key"))).groupBy("_shard", "_piece").agg(F.count("*").alias("n"))
              .select("_shard", "_piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first")))
    order = Window.partitionBy("_shard", "_piece").orderBy("_key", *map(quoted, ids), quoted(size))
    placed = docs.select(*map(quoted, kept), key.alias("_key"), *place(key)).join(pieces, ["_shard", "_piece"])
    return placed.select(*map(quoted, kept), F.col("_shard").alias("shard"),
                         (F.col("_first") + F.row_number().over(order) - 1).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own (shard=N), the rows of every file in the order of their slots."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
