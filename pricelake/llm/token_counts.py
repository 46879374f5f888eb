"""Token counts of the sections of documents, from one encoding of the whole document.

Encoding sections one by one gives other tokens than encoding the document, so
a document is encoded once and its tokens are joined to the sections by their
character spans. A token that crosses a boundary belongs to the section that
holds most of its characters; of several, to the first.
"""

from __future__ import annotations

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from pricelake.llm.byte_bpe import SPLIT
from pricelake.llm.common import map_texts, per_worker


class OffsetEncoder:
    """Encodes texts to the spans of their tokens in code points."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each token. A character split between tokens belongs to the token with its first byte."""
        ids = np.array(self.encoding.encode_ordinary(text), dtype=np.int64)
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        ends = np.cumsum(self.sizes[ids])
        if len(data) > len(text):
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            ends = characters[ends]
        return np.concatenate([[0], ends[:-1]]) if len(ends) else ends, ends


def allocate(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The section of each token: the one that holds most of its characters, or the first of several.

    ``bounds`` are the ends of the sections, which follow one another from 0.
    """
    first = np.minimum(np.searchsorted(bounds, starts, side="right"), len(bounds) - 1)
    last = np.minimum(np.searchsorted(bounds, np.maximum(ends, starts + 1), side="left"), len(bounds) - 1)
    section = first.copy()
    for t in np.nonzero(last > first)[0]:
        edges = np.concatenate([[starts[t]], bounds[first[t]:last[t]], [ends[t]]])
        section[t] = first[t] + int(np.argmax(np.diff(edges)))
    return section


def section_ends(text: str) -> np.ndarray:
    """The ends of a text's lines, each with its line break."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return ends


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with the token counts of each whole ``text`` in place of the text.

    Adds n_tokens, section_ends (code points; a section is a line with its line
    break) and section_tokens, which add up to n_tokens. A null or empty text
    has one empty section without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder = per_worker(OffsetEncoder, shared)

        def compute(text: str | None) -> tuple:
            bounds = section_ends(text or "")
            starts, ends = encoder.spans(text or "")
            counts = np.bincount(allocate(starts, ends, bounds), minlength=len(bounds)) if len(ends) else 0 * bounds
            return len(ends), bounds, counts

        return compute

    return map_texts(docs, "text", make, "n_tokens long, section_ends array<long>, section_tokens array<long>")
