"""Benchmark decontamination: documents that hold a test item, also with a few edits.

An item of m characters may differ in up to k = m * ``max_edits`` of them. Cut
into k + 1 pieces, at least one piece is then found unchanged. All pieces of all
items are searched in one pass over a text; around each hit, the bit-parallel
algorithm of Myers computes the edit distance of the whole item.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import map_texts, per_worker

TERMS = re.compile(r"[^\W_]+")


def normal(text: str | None) -> str:
    """The words of a text in lower case between single spaces."""
    return " ".join(["", *TERMS.findall((text or "").lower()), ""])


def distance_within(pattern: dict[str, int], m: int, text: str, most: int) -> bool:
    """Whether some part of ``text`` is at most ``most`` edits from a pattern of m characters.

    ``pattern`` has for each character the bits of the places where it stands.
    The bits of ``up`` and ``down`` tell where the column of distances rises and
    falls; a match may begin anywhere, so the top row is 0.
    """
    mask, last = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = mask, 0, m
    for character in text:
        same = pattern.get(character, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & mask
        right_down = up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        if distance <= most:
            return True
        right_up = right_up << 1 & mask
        right_down = right_down << 1 & mask
        up = right_down | ~(diagonal | right_up) & mask
        down = right_up & diagonal
    return False


class ItemSearch:
    """Finds test items in texts. ``items`` are (id, text); those without a word are never found."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float = 0.05):
        self.items = []
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for item, text in items:
            text = normal(text)
            if not text.strip():
                continue
            k = int(len(text) * max_edits)
            bits: dict[str, int] = {}
            for at, character in enumerate(text):
                bits[character] = bits.get(character, 0) | 1 << at
            for piece in range(k + 1):
                start, end = len(text) * piece // (k + 1), len(text) * (piece + 1) // (k + 1)
                places.setdefault(text[start:end], []).append((len(self.items), end))
            self.items.append((item, len(text), k, bits))
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[int]:
        """The sorted ids of the items that a whole text holds."""
        if not self.items:
            return []
        text, found, tried = normal(text), set(), set()
        for last, places in self.pieces.iter(text):
            for k, end in places:
                item, size, edits, bits = self.items[k]
                start = last + 1 - end
                # Hits of one occurrence lie within the edits of each other; a window is tried once.
                spot = k, start // (edits + 1)
                if item in found or spot in tried:
                    continue
                tried.add(spot)
                start = spot[1] * (edits + 1)
                window = text[max(0, start - edits):start + size + 2 * edits + 1]
                if distance_within(bits, size, window, edits):
                    found.add(item)
        return sorted(found)


def blocks(benchmark: DataFrame, max_items: int) -> Iterator[list[tuple[int, str]]]:
    """The items of the benchmark in blocks of about ``max_items``, dealt out by a hash of the id."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    n = -(-items.count() // max_items)
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).collect()]


def find_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.05, max_items: int = 50_000) -> DataFrame:
    """``docs`` with ``found_items``: the sorted ids of the benchmark items that each whole ``text`` holds.

    Case, punctuation and white space don't count. A null or empty text and an
    empty benchmark give empty lists. Up to ``max_items`` items are searched in
    one pass; more take several passes.
    """
    found = docs.withColumn("found_items", F.array().cast("array<bigint>"))
    for block in blocks(benchmark, max_items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make(shared: Broadcast = shared) -> Callable:
            search = per_worker(ItemSearch, shared, max_edits)
            return lambda text: (search.find(text),)

        found = (map_texts(found.withColumn("_copy", F.col("text")), "_copy", make, "_block array<bigint>")
                 .withColumn("found_items", F.array_sort(F.array_union("found_items", "_block"))).drop("_block"))
    return found
