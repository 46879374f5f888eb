"""Language identification of documents that may mix languages.

A language is known by the scripts it is written in and the frequencies of its
letter trigrams. The script of a word leaves only the languages that use it;
each gets a score from the word's trigrams, and the Viterbi algorithm finds the
best labelling of the words, where every change of language costs
``switch_cost``. Runs of one label are the document's spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import drop_built, map_texts, per_worker, slices

# A word: letters with the marks on them, such as vowel signs.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
ASCII_LETTERS = re.compile("[a-z]+")  # the same for small ASCII text, and faster

# The first code point of each range of letters and its script (Unicode blocks).
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Indic"), (0x0E00, "Thai"),
    (0x0E80, "Other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"),
    (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0x10000, "Other"),
    (0x20000, "Han"),
]
SCRIPT_STARTS = [start for start, _ in SCRIPT_RANGES]


# The score of a language that isn't written in a word's script.
IMPOSSIBLE = -1e4


def word_pattern(text: str) -> re.Pattern | regex.Pattern:
    """The pattern of words in a text of small letters."""
    return ASCII_LETTERS if text.isascii() else LETTERS


def script(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPT_RANGES[bisect_right(SCRIPT_STARTS, ord(word[0])) - 1][1]


def trigrams(word: str) -> list[str]:
    """The trigrams of a word between two spaces."""
    padded = f" {word} "
    return [padded[k:k + 3] for k in range(len(padded) - 2)]


def count_trigrams(docs: DataFrame) -> DataFrame:
    """How often each trigram occurs in all texts of each language: lang, script, gram, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_built()
        words: dict[str, Counter] = defaultdict(Counter)
        grams: Counter = Counter()

        def fold() -> None:
            for lang, counts in words.items():
                for word, n in counts.items():
                    kind = script(word)
                    for gram in trigrams(word):
                        grams[lang, kind, gram] += n
            words.clear()

        for batch in slices(batches):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lower = text.lower()
                words[lang].update(word_pattern(lower).findall(lower))
            if sum(map(len, words.values())) > 200_000:
                fold()
        fold()
        keys = list(zip(*grams)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(k, pa.string()) for k in keys), pa.array(grams.values(), pa.int64())],
            names=["lang", "script", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return (known.mapInArrow(run, "lang string, script string, gram string, n long")
            .groupBy("lang", "script", "gram").agg(F.sum("n").alias("n")))


# Trigrams with a smaller share of a language's text count as unseen. So a language has a million at most.
LEAST_SHARE = 1e-6


class LanguageModel:
    """Trigram scores by language, learnt from ``count_trigrams``.

    An unseen trigram has the same share in every language, however much text each
    was learnt from. ``min_script_share`` is the share of a language's trigrams from
    which on it counts as written in a script.
    """

    def __init__(self, counts: DataFrame, min_script_share: float = 0.01, switch_cost: float = 24.0):
        self.switch_cost = switch_cost
        by_script = counts.groupBy("lang", "script").agg(F.sum("n").alias("n")).orderBy("lang", "script").collect()
        by_lang = Counter()
        for r in by_script:
            by_lang[r.lang] += r.n
        self.langs = sorted(by_lang)
        self.scripts = defaultdict(list)
        for r in by_script:
            if r.n >= min_script_share * by_lang[r.lang]:
                self.scripts[r.script].append(self.langs.index(r.lang))
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        shares = (counts.groupBy("gram", "lang").agg(F.sum("n").alias("n")).join(totals, "lang")
                  .select("gram", "lang", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= LEAST_SHARE)
                  .groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("langs")).orderBy("gram").collect())
        # Log-probabilities, a row per trigram and a column per language; the last row is for unseen trigrams.
        seen = np.zeros((len(shares) + 1, len(self.langs)))
        self.grams = {r.gram: row for row, r in enumerate(shares)}
        for row, r in enumerate(shares):
            for lang, share in r.langs:
                seen[row, self.langs.index(lang)] = share
        self.scores = np.log(seen + LEAST_SHARE)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log-probability of each word in each language, less that of the best; or IMPOSSIBLE by its script."""
        grams = [trigrams(word) for word in words]
        rows = [self.grams.get(gram, len(self.grams)) for of_word in grams for gram in of_word]
        firsts = np.cumsum([0, *map(len, grams[:-1])])
        sums = np.add.reduceat(self.scores[rows], firsts)
        for k, word in enumerate(words):
            if not "a" <= word[0] <= "z" or len(self.scripts["Latin"]) < len(self.langs):
                if candidates := self.scripts.get(script(word)):
                    sums[k, [c for c in range(len(self.langs)) if c not in candidates]] = IMPOSSIBLE
        return sums - sums.max(axis=1, keepdims=True)

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word by the Viterbi algorithm, from a row of scores per language."""
        main = int(scores.sum(axis=1).argmax())
        gains = np.cumsum(scores - scores[main], axis=1)
        lowest = np.minimum(np.minimum.accumulate(gains, axis=1), 0)
        if (gains - lowest).max() <= self.switch_cost / 2:
            # No stretch of words gains half a change's cost in another language, so no change can pay.
            return np.full(scores.shape[1], main)
        best = [0.0] * len(self.langs)
        changed = []  # for each word: which languages are best entered by a change, and from which language
        for column in scores.T.tolist():
            top = max(best)
            change = top - self.switch_cost
            changed.append((best.index(top), [b < change for b in best]) if min(best) < change else None)
            best = [(b if b >= change else change) + s for b, s in zip(best, column, strict=True)]
        labels, at = [], best.index(max(best))
        for step in reversed(changed):
            labels.append(at)
            if step and step[1][at]:
                at = step[0]
        return np.array(labels[::-1])


class WordScores:
    """The scores of words that a task has met; ``most`` bounds how many it remembers."""

    def __init__(self, model: LanguageModel, most: int):
        self.model, self.most = model, most
        self.places: dict[str, int] = {}
        self.table = np.zeros((len(model.langs), 0))

    def of(self, words: list[str]) -> np.ndarray:
        """The scores of the words: a row per language, a column per word."""
        if len(self.places) > self.most:
            self.places.clear()
        found = list(map(self.places.get, words))
        if None in found:
            new = list({word for word, place in zip(words, found, strict=True) if place is None})
            start, end = len(self.places), len(self.places) + len(new)
            if end > self.table.shape[1]:
                self.table = np.hstack([self.table, np.zeros((len(self.table), max(end, 10_000)))])
            self.table[:, start:end] = self.model.word_scores(new).T
            self.places.update(zip(new, range(start, end), strict=True))
            found = list(map(self.places.get, words))
        return self.table[:, found]


def identify(docs: DataFrame, model: LanguageModel, cache_words: int = 300_000) -> DataFrame:
    """``docs`` with the language of each whole ``text`` in place of the text.

    Adds lang_pred (the language with the most letters; of several, the first by
    name), score (its share of the letters), and the spans of one language as
    span_starts, span_ends (code points) and span_langs. A null text or one
    without letters, or a model that has learnt nothing, gives ``und``, 0 and no
    spans. ``cache_words`` bounds the word scores that a Python worker remembers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scores = per_worker(WordScores, shared, cache_words)
        return lambda text: spans_of(text or "", scores)

    return map_texts(docs, "text", make, "lang_pred string, score double, span_starts array<int>, "
                                         "span_ends array<int>, span_langs array<string>")


def spans_of(text: str, scores: WordScores) -> tuple[str, float, list[int], list[int], list[str]]:
    """The main language of a text, its share of the letters, and the starts, ends and languages of its spans."""
    langs = scores.model.langs
    lower = text.lower()
    if len(lower) != len(text):  # some capitals have two small letters; places must stay the same
        lower = "".join(c.lower()[0] for c in text)
    words = word_pattern(lower).findall(lower)
    if not words or not langs:
        return "und", 0.0, [], [], []
    labels = scores.model.label(scores.of(words))
    letters = np.bincount(labels, weights=np.fromiter(map(len, words), dtype=np.int64), minlength=len(langs))
    firsts = np.nonzero(np.diff(labels, prepend=-1))[0]  # the first word of each span
    if len(firsts) == 1:
        starts, ends = [lower.index(words[0])], [lower.rindex(words[-1]) + len(words[-1])]
    else:
        places = [m.span() for m in word_pattern(lower).finditer(lower)]
        starts, ends = [places[k][0] for k in firsts], [places[k - 1][1] for k in [*firsts[1:], len(places)]]
    return (langs[int(letters.argmax())], float(letters.max() / letters.sum()), starts, ends,
            [langs[labels[k]] for k in firsts])
