"""Operators that compare documents, on small tables and against brute force."""

import random
import time
from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from pricelake.llm import languages, near_duplicates, page_text, quality_model, quality_rules
from pricelake.llm.common import held_out
from pricelake.llm.components import connected

WORDS = {"en": "the and of that with from this have which their would there about when".split(),
         "de": "der die und nicht mit auch werden eine über schon zwischen gegen während möchte".split(),
         "ru": "это который только может после через также больше другой первый".split()}


def prose(lang, n, rng):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_frequent_lines_reject_a_document(documents, odd):
    rng = random.Random(1)
    notice = prose("en", 60, rng)
    rows = [(k, f"{notice}\n{prose('en', 10, rng)} {k}", "en", "a", 0) for k in range(12)]
    rows += [(20, notice + "\nalone", "en", "b", 0), (21, " ".join(f"w{k}" for k in range(80)), "en", "a", 0)]
    found = {r.doc_id: r for r in quality_rules.apply_rules(documents(rows), max_texts=10, max_repeated=1).collect()}
    assert [found[k].kept for k in (0, 11, 20, 21)] == [False, False, True, True]
    assert found[0].removed_lines == [0] and quality_rules.remove_lines(rows[0][1], [0]) == rows[0][1].split("\n")[1]
    copies = documents([(k, rows[0][1], "en", "a", 0) for k in range(40)])
    assert quality_rules.apply_rules(copies, max_texts=10, max_repeated=1).where("kept").count() == 40
    assert quality_rules.apply_rules(odd).where("base_failed and not kept").count() == 7
    assert quality_rules.apply_rules(odd.limit(0)).count() == 0


def test_lines_are_judged_alike_at_every_size(documents):
    """A notice in an eighth of a host's texts is removed, a short line in a thirtieth isn't."""
    for n in (120, 3600):
        rows = [(k, "\n".join([f"story {k}"] + ["All rights reserved"] * (k % 8 == 0) + ["Read more"] * (k % 30 == 1)), "en", "a", 0)
                for k in range(n)]
        found = quality_rules.apply_rules(documents(rows)).where("size(removed_lines) > 0").select("doc_id").collect()
        assert {r.doc_id for r in found} == set(range(0, n, 8))


def test_languages_and_mixed_text(documents, odd):
    rng = random.Random(2)
    train = documents([(k, prose(lang, 200, rng), lang, "a", 0) for k, lang in enumerate(["en", "de", "ru"] * 5)])
    model = languages.LanguageModel(languages.count_trigrams(train))
    german, english = prose("de", 40, rng), prose("en", 30, rng)
    texts = [german, f"{german} {english}.", f"{english}, {prose('ru', 20, rng)}"]
    rows = {r.doc_id: r for r in languages.identify(documents([(k, t, None, "a", 0) for k, t in enumerate(texts)]), model).collect()}
    assert [rows[k].lang_pred for k in range(2)] == ["de", "de"] and rows[0].score == 1
    assert rows[1].span_langs == ["de", "en"] and rows[1].span_starts == [0, len(german) + 1]
    assert rows[2].span_langs == ["en", "ru"] and rows[2].span_ends == [len(english), len(texts[2])]
    assert [r.lang_pred for r in languages.identify(odd, model).collect()][:4] == ["und"] * 4
    nothing = languages.LanguageModel(languages.count_trigrams(odd.limit(0)))
    assert {r.lang_pred for r in languages.identify(odd, nothing).collect()} == {"und"}


def made_up_words(seed, letters):
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(3000)]


def test_languages_with_little_text_beside_much(spark, documents):
    """With a thousand times as much text in one language, its texts still are one span."""
    pick, words = random.Random(1), {"aa": made_up_words(2, "abcdefghijklmn"), "bb": made_up_words(3, "hijklmnopqrstu")}
    text = lambda lang, n: " ".join(pick.choices(words[lang], k=n))
    train = [(k, text("aa", 5000), "aa", "s", 0) for k in range(200)] + [(k, text("bb", 100), "bb", "s", 0) for k in range(10)]
    model = languages.LanguageModel(languages.count_trigrams(documents(train)))
    plain = [(k, text(lang, 100), lang, "s", 0) for k, lang in enumerate(["aa"] * 100 + ["bb"] * 20)]
    found = languages.identify(documents(plain), model).collect()
    assert all(r.lang_pred == r.lang and len(r.span_langs) == 1 for r in found)


def test_letters_and_their_marks(documents):
    model = languages.LanguageModel(languages.count_trigrams(documents([(1, "हिन्दी में", "hi", "s", 0), (2, "some words", "en", "s", 0)])))
    found = languages.identify(documents([(1, "² ½ 12 _", None, "s", 0), (2, "हिन्दी", None, "s", 0)]), model).collect()
    assert {r.doc_id: (r.lang_pred, r.span_starts, r.span_ends) for r in found} == {1: ("und", [], []), 2: ("hi", [0], [6])}


def test_text_in_three_languages_is_kept(spark, documents):
    rng = random.Random(6)
    rows = [(k, prose(lang, 200, rng), lang, "a", 0) for k, lang in enumerate(["en", "de", "ru"] * 5)]
    mixed = f"{prose('en', 45, rng)}. {prose('de', 30, rng)}. {prose('ru', 28, rng)}."
    docs = documents([*rows, (100, mixed, None, "a", 0), (101, "12 34", None, "a", 0)], extra="n_chars")
    kept = {r.doc_id: r.text for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept[100] == mixed and set(kept) == {*range(15), 100}


def best_labelling(scores, cost):
    """All labellings, tried one by one."""
    n_langs, n = scores.shape
    best = None
    for code in range(n_langs ** n):
        labels = [code // n_langs ** k % n_langs for k in range(n)]
        value = sum(scores[a, k] for k, a in enumerate(labels)) - cost * sum(a != b for a, b in zip(labels, labels[1:]))
        best = value if best is None else max(best, value)
    return best


def test_viterbi_finds_the_best_labelling():
    import numpy as np

    model = languages.LanguageModel.__new__(languages.LanguageModel)
    model.langs, model.switch_cost = ["a", "b", "c"], 4.0
    rng = np.random.default_rng(3)
    for _ in range(150):
        scores = -rng.integers(0, 6, (3, 7)).astype(float)
        labels = model.label(scores)
        value = scores[labels, range(7)].sum() - 4 * (labels[1:] != labels[:-1]).sum()
        assert value == best_labelling(scores, 4)


def shingle_sets(rows):
    out = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        out[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return out


def components_by_pairs(rows, percent):
    sets = shingle_sets(rows)
    part = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = {k: low if v == high else v for k, v in part.items()}
    return part


def test_near_duplicates_equal_all_pairs(documents):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(3000)]
    rows = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 300]))]
        for copy in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((100 * group + copy, " ".join(words).upper() if copy % 2 else " ".join(words), "en", "a", 0))
    found = {r.doc_id: r for r in near_duplicates.group(documents(rows), threshold=0.85).collect()}
    assert {k: r.component_id for k, r in found.items()} == components_by_pairs(rows, 85)
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in shingle_sets(rows).items()}


def test_pairs_far_from_the_text_that_all_resemble(documents):
    """Two versions of each of many reworked copies: alike, but not like the original or other copies."""
    rng = random.Random(5)
    original = [f"w{k}" for k in range(400)]
    rows = [(1000, " ".join(original), "en", "a", 0)]
    for pair in range(150):
        words = list(original)
        for at in rng.sample(range(400), 11):
            words[at] = f"x{pair}_{at}"
        for version in range(2):
            words[rng.randrange(400)] = f"y{pair}_{version}"
            rows.append((2 * pair + version, " ".join(words), "en", "a", 0))
    found = {r.doc_id: r.component_id for r in near_duplicates.group(documents(rows), threshold=0.85).collect()}
    assert found == components_by_pairs(rows, 85)


def test_rows_with_one_id_count_as_one_document(documents):
    texts = ["a b c d e f", "g h i j k l", "m n o p q r"]
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (7, texts[1]), (7, texts[2]), (9, texts[2]), (None, texts[0])]
    found = near_duplicates.group(documents([(k, t, "en", "a", 0) for k, t in rows])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {
        (1, 1, True), (5, 1, False), (7, 1, False), (9, 1, False), (None, None, True)}


def test_near_duplicates_of_odd_rows(odd):
    found = near_duplicates.group(odd)
    assert found.count() == 7 and found.where("not kept").count() == 0
    left = near_duplicates.keep_one(odd)
    assert left.count() == 6 and left.columns == odd.columns
    assert near_duplicates.group(odd.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 90)], "a long, b long")
    assert {(r.id, r.component) for r in connected(chain).collect()} == {(k, 1) for k in range(1, 41)} | {(90, 90), (100, 90)}


def test_page_text(spark):
    def page(body):
        return f"<html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"

    menu = "<div class='x1'><ul><li>Home</li><li>News</li></ul></div>"
    rows = [(k, "http://Site.example/a", page(f"{menu}<div><p>Story {k} is long enough to be the page.</p></div>")) for k in range(12)]
    rows += [(20, "http://other.example/", page("<nav>menu</nav><article><h1>A &amp; B</h1><p>x<b>y</b>\n z<br>w"
                                                "<div class='comments'>me too</div></article><footer>f</footer>")),
             (21, None, None), (22, "http://other.example/", "<p>open <script>var t='</p>'</script>text &lt;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract(pages, min_pages=10).collect()}
    assert found[3] == "Story 3 is long enough to be the page."  # the menu recurs
    assert found[20] == "A & B xy z w" and found[21] == "" and found[22] == "open text <"
    copies = spark.createDataFrame([(k, "http://s.example/", rows[0][2]) for k in range(15)], pages.schema)
    assert {r.text for r in page_text.extract(copies, min_pages=10).collect()} == {"Home News Story 0 is long enough to be the page."}
    assert page_text.extract(pages.limit(0)).count() == 0


def page_texts(spark, bodies, **options):
    rows = [(k, "http://site.example/", f"<html>{body}</html>") for k, body in enumerate(bodies)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), **options)
    return [r.text for r in found.orderBy("page_id").collect()]


def test_shared_blocks_longer_than_the_stories(spark):
    notice = f"<div>{'We keep small files on your device. ' * 9}</div><div><ul><li>Home<li>News</ul></div>"
    assert page_texts(spark, [f"{notice}<div><p>Story {k}</p></div>" for k in range(12)]) == [f"Story {k}" for k in range(12)]


def test_text_that_pages_of_a_large_site_share(spark):
    """Headings, list items and a box on 3 % of the pages belong to the pages; the menu is on all."""
    box = "<div>Serve it cold.</div>"
    bodies = [f"<div><ul><li>Home</ul></div><div><h2>Ingredients</h2><ul><li>Salt</li><li>Herb {k}</li></ul>{box * (k < 12)}</div>"
              for k in range(400)]
    assert page_texts(spark, bodies) == [f"Ingredients Salt Herb {k}{' Serve it cold.' * (k < 12)}" for k in range(400)]


def test_class_names_and_teasers_dont_hide_the_page(spark):
    story = "<p>The story of this page.</p>"
    teaser = "<article><p>Read this.</p></article>"
    bodies = [f"<body class='showing-comments'>{story}", f"<body id=menu><div class='has-sidebar no-comments'>{story}</div>",
              f"<main class=comments>{story}</main>{teaser * 4}", f"<main>{story}{teaser}</main>", f"<article class=ad>{story}</article>",
              f"<div class='site-footer'>f</div><div class='x Comments-area'>c</div><div id=cookie_notice>n</div>{story}",
              f"<main><p>More news</p><article>{story}</article></main>"]
    whole = "The story of this page."
    assert page_texts(spark, bodies) == [whole, whole, whole, whole + " Read this.", whole, whole, whole]


def test_menus_with_other_entries_on_each_page(spark):
    """Tags and class names tell nothing here: only what recurs on the site goes."""
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(3, 12)))
    stories = [" ".join(word() for _ in range(pick.randint(1, 60))) for _ in range(30)]
    bodies = []
    for k, story in enumerate(stories):
        entries = "".join(f"<li><a href='/{word()}'>{word()} {word()}</a></li>" for _ in range(pick.randint(3, 9)))
        bodies.append(f"<div class=x1><b>Topics</b><ul>{entries}</ul></div><div class=x2><article><p>{story} <a>{word()}{k}</a></p></article></div>"
                      "<div class=x3>All rights reserved.</div>")
    found = page_texts(spark, bodies, marks=False)
    assert [text.rpartition(" ")[0] for text in found] == stories


def test_time_for_deep_pages_grows_in_proportion():
    def seconds(depth):
        start = time.process_time()
        assert page_text.cut("<div>a" * depth)[0] == ["a"] * depth
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * seconds(4000)


def test_quality_model_learns_rules(documents):
    rng = random.Random(5)
    rows = [(k, prose("en", 80, rng).replace(" ", "### " if k % 3 == 0 else " "), "en", "a", 0) for k in range(240)]
    measured = quality_model.measure(documents(rows)).withColumn("quality", (F.col("doc_id") % 3 != 0).cast("int"))
    model = quality_model.fit(measured.where(~held_out()))
    tested = measured.where(held_out()).select("quality", model.score().alias("score"))
    assert tested.where((F.col("score") >= 0.7) == (F.col("quality") == 1)).count() == tested.count() > 30
    one_label = quality_model.fit(measured.where("quality = 1"))
    assert measured.select(one_label.score().alias("s")).where("s < 0.99").count() == 0
    assert measured.limit(1).select(quality_model.fit(measured.limit(0)).score().alias("s")).first().s == 0.5
