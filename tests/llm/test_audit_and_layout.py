"""Source divergence, whitening and sharding against plain definitions of each."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import sharding, source_divergence, whitening

DOCS = "doc_id long, lang string, source string, text string"


def plain_divergences(docs, min_docs, top_terms):
    """The definition over all terms and all pairs of sources."""
    count, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        count[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                rows |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


def made_up_docs(n=300):
    pick = random.Random(5)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)] + ["Élan", "ÉLAN", "中文", "don't", "A1b"]
    docs = [(k, pick.choice(["en", "de", None]), pick.choice(["a", "b", "b", "b", "é", None]),
             " ".join(pick.choices(words, weights=[1 / (j + 1) for j in range(len(words))], k=pick.randrange(40)))) for k in range(n)]
    return [*docs, (n, "en", "silent", None), (n + 1, "fr", "x", "only here"), (n + 2, "fr", "y", ""), (n + 3, "it", "alone", "uno uno")]


@pytest.mark.parametrize("top_terms", [5, 200])
def test_divergences_equal_the_definition(spark, top_terms):
    docs = made_up_docs()
    found = source_divergence.divergences(spark.createDataFrame(docs, DOCS), top_terms=top_terms).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_divergences(docs, 3, top_terms)


def test_terms_of_a_long_text_and_of_full_tasks(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE", 7)
    docs = spark.createDataFrame([(1, "en", "a", "One two, one " * 50 + "x" * 40), (2, "en", "a", "two")], DOCS).coalesce(1)
    counts = source_divergence.count_terms(docs, most=1).where("term is not null").groupBy("term").agg(F.sum("n"), F.sum("docs"))
    assert set(map(tuple, counts.collect())) == {("one", 100, 1), ("two", 51, 2), ("x" * 40, 1, 1)}


def test_divergences_of_an_empty_table(spark):
    assert source_divergence.divergences(spark.createDataFrame([], DOCS)).collect() == []


def vectors(n=400, width=6):
    pick = np.random.default_rng(3)
    return (pick.normal(size=(n, width)) @ pick.normal(size=(width, width)) + 3).round(3).tolist()


def test_whitening_equals_numpy(spark):
    rows = vectors()
    odd = [None, [], [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    grid = whitening.on_grid(df)
    model = whitening.fit(grid, most=4)
    x = np.floor(np.array(rows) * 64) + 1_000_000
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == len(rows) and np.allclose(model.variances, values[::-1][:4], rtol=1e-9)
    assert np.allclose(np.abs((model.components * components[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-9)
    assert whitening.identity_error(grid, model) < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(grid, model).collect()}
    assert sorted(found) == list(range(len(rows)))
    sums = [int(s) for s in x.sum(axis=0)]
    for k, row in enumerate(x):
        assert int(found[k].deviation) == sum((model.n * int(a) - s) ** 2 for a, s in zip(row, sums))
        assert np.allclose(found[k].whitened, (row - x.mean(axis=0)) @ model.components / np.sqrt(model.variances))


def test_whitening_is_exact_for_large_entries_and_leaves_out_flat_dimensions(spark):
    rows = [[1e11 * (k % 3), 5.0, float(k)] for k in range(9)]
    grid = whitening.on_grid(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    model = whitening.fit(grid)
    assert len(model.variances) == 1  # the others vanish beside the first
    x = [[int(c * 64) + 1_000_000 for c in row] for row in rows]
    want = [sum((9 * a - sum(col)) ** 2 for a, col in zip(row, zip(*x))) for row in x]
    assert [int(r.deviation) for r in whitening.whiten(grid, model).orderBy("vec_id").collect()] == want
    assert whitening.fit(grid.where("false")) is None


@pytest.mark.parametrize("n", [0, 1, 5, 3000])
def test_shards_have_equal_bytes_and_slots_without_gaps(spark, n):
    pick = random.Random(n)
    rows = [(k, pick.randrange(1, 200), "text") for k in range(n)]
    rows += rows[:n // 10]  # repeated rows
    df = spark.createDataFrame(rows, "doc_id long, size long, slot string")
    shards = defaultdict(list)
    for r in sharding.assign_shards(df, shards=7, rows_per_task=100).collect():
        shards[r.shard].append(r)
    assert sum(map(len, shards.values())) == len(rows) and set(shards) <= set(range(7))
    for found in shards.values():
        assert sorted(r.slot for r in found) == list(range(len(found)))
    if n == 3000:
        share = sum(r[1] for r in rows) / 7
        assert all(abs(sum(r.size for r in found) - share) <= 800 for found in shards.values())


def test_one_row_may_be_larger_than_a_shard(spark):
    df = spark.createDataFrame([(k, 10**6 if k == 3 else 1) for k in range(50)], "doc_id long, size long")
    found = sharding.assign_shards(df, shards=4).collect()
    assert sorted(r.doc_id for r in found) == list(range(50))


def test_written_shards_keep_every_row(spark, scratch):
    df = spark.createDataFrame([(k, k + 1) for k in range(200)], "doc_id long, size long")
    assigned = sharding.assign_shards(df, shards=3)
    sharding.write_shards(assigned, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert set(map(tuple, back.select(*assigned.columns).collect())) == set(map(tuple, assigned.collect()))
