"""Operators against plain Python versions of what they promise, on texts made up for the tests."""

import math
import random
from collections import defaultdict

import pytest

from pricelake.llm import licences, quality_model, quality_rules


def verdicts(rows, max_texts, max_removed, max_share):
    """(doc_id, removed lines, removed words, kept) of each row, by looking at every line of every text of its host."""
    texts = defaultdict(set)
    for _, text, _, host, _ in rows:
        texts[host].add(text or "")

    def same(line):
        return " ".join(line.lower().split())

    found = []
    for doc_id, text, _, host, _ in rows:
        lines = [line for line in (text or "").split("\n") if line.split()]
        holders = [sum(same(line) in map(same, other.split("\n")) for other in texts[host]) for line in lines]
        gone = [k for k, n in enumerate(holders) if n > max_texts and n > max_share * len(texts[host])]
        n_removed, n_words = sum(len(lines[k].split()) for k in gone), len((text or "").split())
        found.append((doc_id, gone, n_removed, n_words >= 4 and n_removed <= max_removed * n_words))
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_line_rule_equals_the_definition(documents, seed):
    rng = random.Random(seed)
    pool = ["All rights reserved", "all  RIGHTS reserved", "Read more", "Ä Ö", "", "  ", "Share this page now", *[f"line {k}" for k in range(12)]]
    rows = [(k, "\n".join(rng.choices(pool, k=rng.randrange(7))), "en", rng.choice(["a", "a", "b", None]), 0) for k in range(70)]
    rows += [(100, None, "en", "a", 0), rows[3], rows[3]]
    found = quality_rules.apply_rules(documents(rows), max_texts=4, max_removed=0.5, min_words=4, max_repeated=1, max_share=0.2)
    got = sorted((r.doc_id, r.removed_lines, r.removed_words, r.kept) for r in found.collect())
    want = verdicts(rows, 4, 0.5, 0.2)
    assert got == want
    assert any(gone for _, gone, _, _ in want) and len({kept for *_, kept in want}) == 2


def test_licences_equal_a_comparison_with_every_known_text(documents):
    """Each text and each of its lines, compared word by word with each known text."""
    known = [("A", "Use it freely, but keep this notice."), ("B", "No warranty.\nAt all!"), ("C", "Keep off")]
    parts = ["use it FREELY but keep this notice", "No warranty", "at all", "keep -- off.", "Copyright (c) 2020 Somebody", "keep on", "", "..."]

    def words(text):
        lines = [line for line in text.split("\n") if not line.startswith("Copyright")]
        return "".join(c.lower() if c.isalnum() else " " for c in "\n".join(lines)).split()

    def licence(text):
        return next((name for name, other in known if words(text) and words(text) == words(other)), None)

    rng = random.Random(3)
    rows = [(k, "\n".join(rng.choices(parts, k=rng.randrange(5))), "en", "a", 0) for k in range(900)] + [(900, None, "en", "a", 0)]
    got = {r.doc_id: (r.text_licence, r.notices, r.licensed) for r in licences.find_licences(documents(rows), known).collect()}
    want = {}
    for doc_id, text, *_ in rows:
        whole, lines = licence(text or ""), sorted({licence(line) for line in (text or "").split("\n")} - {None})
        want[doc_id] = (whole, lines, bool(whole or lines))
    assert got == want
    assert {whole for whole, *_ in want.values()} == {"A", "B", "C", None}


def test_scores_equal_the_sum_of_the_rules_that_hold(spark, documents):
    rng = random.Random(4)
    good = [(k, " ".join(rng.choices(["meadow", "river", "stone.", "walking", "the"], k=rng.randrange(40, 90))), "en", "a", 1) for k in range(60)]
    bad = [(k + 60, " ".join(rng.choices(["BUY", "now!", "$$$", "a", "|"], k=rng.randrange(3, 60))), "en", "a", 0) for k in range(60)]
    measured = quality_model.measure(documents(good + bad + [(200, None, None, None, None), (201, "", None, None, None)], "quality"))
    model = quality_model.fit(measured)
    assert model.weights

    def holds(rule, row):
        conditions = [c.split() for c in rule.split(" AND ")]
        return all(row[name] <= float(limit[:-1]) if sign == "<=" else row[name] > float(limit[:-1]) for name, sign, limit in conditions)

    rows = measured.withColumn("quality_score", model.score()).collect()
    assert len(rows) == 122
    for row in rows:
        total = model.intercept + sum(weight for rule, weight in model.weights.items() if holds(rule, row))
        assert math.isclose(row.quality_score, 1 / (1 + math.exp(-total)), rel_tol=1e-9)
    assert all((r.quality_score > 0.5) == (r.quality == 1) for r in rows if r.quality is not None)
