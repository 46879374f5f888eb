"""Byte-level BPE as a transducer that reads bytes and writes token ids.

The encoding of a text has a useful property: cut off its last token, and what
is left is the encoding of the shorter text. So each prefix of a text has one
last token, the one that may follow the last token before it. Reading the text,
a transducer needs to know only the starts from which a token may still be
growing. Starts whose encodings differ keep what they have in common as
written output and the rest as pending tokens; once only one reading is
possible, its tokens are written. The states are lists of such starts. They are
made when a text first reaches them and then kept, as are the transitions.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator

import regex
from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.common import map_texts, per_worker

# The published split pattern of the vocabulary: each match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The rank of pairs that don't merge.
NEVER = 2**31


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The tokens and ids of a rank file: a line holds a token in base64 and its id."""
    if os.path.exists(path):
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    else:
        lines = [r.value for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


class Transducer:
    """Encodes bytes by ``ranks``; a merge of two tokens has the rank of the token it makes.

    A start is (node, last, pending): the part of a token read since the start,
    the token before the start (None at the text's beginning), and the tokens
    not yet written. No more than twice ``max_states`` states are kept.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        self.ranks = ranks
        self.max_states = max_states
        self.parts = {part: part for token in ranks for k in range(1, len(token)) for part in [token[:k]]}
        self.tokens = {token: (token, rank) for token, rank in ranks.items()}
        self.made: dict[bytes, tuple[int, bytes, bytes]] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first, which has read nothing."""
        self.states: dict[tuple, int] = {}
        self.starts: list[tuple] = []
        self.moves: list[dict[int, tuple[int, tuple[int, ...]]]] = []
        self.ends: list[tuple[int, ...]] = []
        self.add(((b"", None, ()),), ())

    def add(self, state: tuple, end: tuple[int, ...]) -> int:
        """The number of a state, new or known; ``end`` are the ids to write if the text ends there."""
        if state not in self.states:
            self.states[state] = len(self.starts)
            self.starts.append(state)
            self.moves.append({})
            self.ends.append(end)
        return self.states[state]

    def merge(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """Merge the pair of the lowest rank, leftmost first, until none or ``down_to`` parts are left."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > down_to:
            rank, k = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def halves(self, token: bytes) -> tuple[int, bytes, bytes]:
        """The rank of the merge that makes a token, and the two parts that it joins; a byte is made at once."""
        if token not in self.made:
            self.made[token] = (self.ranks[token], *self.merge(token, 2)) if len(token) > 1 else (-1, token, token)
        return self.made[token]

    def may_follow(self, last: bytes | None, token: bytes) -> bool:
        """Whether ``token`` stays as it is behind ``last``; at the beginning, whether it is its own encoding.

        Goes back in time: undoing the later of the merges that made the two
        shows which parts met at the boundary before. If these had merged with
        each other first, the tokens can't stand side by side.
        """
        if last is None:
            return self.merge(token) == [token]
        until, strict = NEVER, True
        while True:
            rank = self.ranks.get(last + token, NEVER)
            if rank < until or (rank == until and not strict):
                return False
            (left_rank, _, right), (right_rank, left, _) = self.halves(last), self.halves(token)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                until, strict, last = left_rank, True, right
            else:  # of equal merges, the leftmost comes first
                until, strict, token = right_rank, False, left

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after ``byte`` and the ids written on the way to it."""
        grown, ended = [], None
        for node, last, pending in self.starts[state]:
            token = node + bytes([byte])
            if part := self.parts.get(token):
                grown.append((part, last, pending))
            if ended is None and token in self.tokens and self.may_follow(last, token):
                token, rank = self.tokens[token]
                ended = (b"", token, (*pending, rank))
        grown.append(ended)
        common = grown[0][2] if len(grown) == 1 else os.path.commonprefix([pending for _, _, pending in grown])
        after = tuple((node, last, pending[len(common):]) for node, last, pending in grown) if common else tuple(grown)
        self.moves[state][byte] = found = self.add(after, ended[2][len(common):]), tuple(common)
        return found

    def encode(self, data: bytes) -> list[int]:
        """The token ids of ``data``."""
        state, ids = 0, []
        for k in range(0, len(data), self.max_states):
            if len(self.starts) > self.max_states:
                reached = self.starts[state], self.ends[state]
                self.forget()
                state = self.add(*reached)
            moves = self.moves
            for byte in data[k:k + self.max_states]:
                state, written = moves[state].get(byte) or self.move(state, byte)
                if written:
                    ids += written
        ids += self.ends[state]
        return ids


class Encoder:
    """Encodes texts: splits them by ``pattern`` and remembers the ids of up to ``cache_pieces`` pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, cache_pieces: int = 400_000):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.cache_pieces = cache_pieces
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        if len(self.known) > self.cache_pieces:
            self.known.clear()
        ids, known = [], self.known
        for piece in self.split(text):
            if (found := known.get(piece)) is None:
                found = known[piece] = self.transducer.encode(piece.encode())
            ids += found
        return ids


def decode(ids: Iterable[int], tokens: list[bytes], chunk: int = 4096) -> Iterator[str]:
    """The text of ``ids`` piece by piece; a character cut by a token's end waits for its other bytes.

    Bytes that aren't UTF-8 become the replacement character.
    """
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    ids = list(ids)
    for k in range(0, len(ids), chunk):
        yield characters.decode(b"".join(map(tokens.__getitem__, ids[k:k + chunk])))
    yield characters.decode(b"", final=True)


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token by its id; unused ids are empty."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with the token ids of each whole ``text`` (array ``ids``) in place of the text; null has none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder = per_worker(Encoder, shared)
        return lambda text: (encoder.encode(text or ""),)

    return map_texts(docs, "text", make, "ids array<int>")


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with digests of each whole ``text``'s tokens in place of the text.

    Adds n_tokens, ids_sha256 (of the decimal ids with one space between) and
    decoded_sha256 (of the bytes that the ids decode to).
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder, tokens = per_worker(Encoder, shared), token_bytes(shared.value)
        names = list(map(str, range(len(tokens))))

        def compute(text: str | None) -> tuple:
            ids, decoded = encoder.encode(text or ""), hashlib.sha256()
            for part in decode(ids, tokens):
                decoded.update(part.encode())
            return len(ids), hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(), decoded.hexdigest()

        return compute

    return map_texts(docs, "text", make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
