"""The main text of web pages, without what a site repeats around it.

Every container that can hold a template part (a menu, a notice, a footer) is
hashed with all it contains. A container of links alone is hashed by its
structure, since menus name other pages each time. A host's containers that recur
on a large share of its pages are its template and are deleted. What only occurs
once but is marked as page furniture by its tag, role or class is left out too.
Pages that mark their article or main part keep that part alone.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import map_texts, stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u "
                   "var wbr ins del label img".split())
# Single blocks of text: pages may share a heading or a list item without a template.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr figcaption".split()) | INLINE
# Never text of the page.
UNSEEN = frozenset("head script style noscript template iframe object svg math canvas audio video".split())
FURNITURE = frozenset("nav footer aside form button select textarea dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
MARKS = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies "
                  "consent notice gdpr popup modal newsletter subscribe nav navbar navigation menu breadcrumb breadcrumbs "
                  "sidebar footer masthead share sharing social related widget pagination".split())
COMMENTS = frozenset("comment comments reply replies respond disqus".split())
# Words that may stand beside these in a class name, such as "site-footer". Other words change what it says: "has-sidebar".
BESIDE = frozenset("site page global main primary secondary top bottom bar box area section block list item items link links "
                   "button buttons icons form title text post posts article articles".split())
MAIN = frozenset(["article", "main"])
# A container with links has up to so many other characters, such as a menu's title, if it counts as links alone.
BESIDE_LINKS = 20
BITS = 2**64 - 1


@lru_cache(maxsize=20_000)
def named(name: str) -> str:
    """What a whole class name or id says of its element: comments, furniture or nothing."""
    words = set(re.findall(r"[^\W\d_]+", name.lower()))
    if not words <= MARKS | COMMENTS | BESIDE:
        return ""
    return "comments" if words & COMMENTS else "furniture" if words & MARKS else ""


class Element:
    """An open element and what it has held so far."""

    __slots__ = ("tag", "why", "names", "number", "content", "shapes", "link_chars", "other_chars", "has_main")

    def __init__(self, tag: str, why: str, names: str, number: int | None):
        self.tag, self.why, self.names, self.number = tag, why, names, number
        self.content = 0  # hash of all it holds, in order
        self.shapes: set[int] = set()  # the different structures of its children
        self.link_chars = self.other_chars = 0
        self.has_main = tag in MAIN

    def add(self, part: int) -> None:
        self.content = (self.content * 0x9E3779B97F4A7C15 + part + 1) & BITS


class Page(HTMLParser):
    """Cuts a page into runs of text below the same elements, and hashes its containers.

    Every element is hashed from the hashes of its children, so the time grows
    with the size of a page, however deep it is.
    """

    def __init__(self, html: str, marks: bool = True):
        super().__init__(convert_charrefs=True)
        self.marks = marks
        self.open = [Element("", "", "", None)]
        self.depth: Counter = Counter()  # how many elements of each tag are open
        self.containers: list[list[int]] = []  # hash, first run, end of the last run
        self.articles = 0
        self.runs: list[tuple] = []  # text pieces, whether furniture, number of the article or 0, whether in main
        self.where: tuple | None = None
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self.leave()

    def why_not(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Why an element's text isn't main text: unseen, comments or furniture; empty if it may be."""
        if tag in UNSEEN:
            return "unseen"
        if not self.marks or tag in MAIN or tag in ("html", "body"):
            return ""
        says = {named(name) for k, v in attrs if k in ("class", "id") and v for name in v.split()} if attrs else ()
        if "comments" in says:
            return "comments"
        if tag in FURNITURE or (tag == "header" and not any(self.depth[t] for t in MAIN)):
            return "furniture"
        return "furniture" if "furniture" in says or any(k == "role" and v in ROLES for k, v in attrs) else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.where = None
            if any(e.tag == "p" for e in self.open[-4:]):  # a block ends the paragraph before it
                self.handle_endtag("p")
        if tag in VOID:
            return
        above = self.open[-1].why
        if tag in MAIN and above == "furniture" and not self.depth["aside"]:
            above = ""  # a form or a menu that never ended, or that wraps the whole page
        why = above or self.why_not(tag, attrs)
        number = None
        if why != "unseen" and tag not in MAIN and tag not in ("html", "body") and tag not in PROSE:
            number = len(self.containers)
            self.containers.append([0, len(self.runs), 0])
        if tag == "article" and not self.depth["article"]:
            self.articles += 1
        self.depth[tag] += 1
        self.open.append(Element(tag, why, " ".join(v for k, v in attrs if k == "class" and v), number))

    def leave(self) -> None:
        done, above = self.open.pop(), self.open[-1]
        self.depth[done.tag] -= 1
        if done.tag not in INLINE:
            self.where = None
        if done.why == "unseen":
            return
        shape = xxhash.xxh64_intdigest(f"{done.tag} {done.names} {sorted(done.shapes)}")
        content = xxhash.xxh64_intdigest(f"{done.tag} {done.content}")
        if done.number is not None:
            links_alone = done.link_chars and done.other_chars <= min(BESIDE_LINKS, done.link_chars) and not done.has_main
            self.containers[done.number][0] = (shape if links_alone else content) - 2**63
            self.containers[done.number][2] = len(self.runs)
        above.add(content)
        above.shapes.add(shape)
        above.link_chars += done.link_chars
        above.other_chars += done.other_chars
        above.has_main |= done.has_main

    def handle_endtag(self, tag: str) -> None:
        if self.depth[tag]:
            while self.open[-1].tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        inside = self.open[-1]
        if inside.why == "unseen":
            return
        if text := " ".join(data.split()):
            inside.add(xxhash.xxh64_intdigest(text))
            if self.depth["a"]:
                inside.link_chars += len(text)
            else:
                inside.other_chars += len(text)
        if self.where is None:
            self.where = ([], bool(inside.why), self.articles if self.depth["article"] else 0, self.depth["main"] > 0)
            self.runs.append(self.where)
        self.where[0].append(data)


def main_parts(parts: list[tuple]) -> list[bool]:
    """Whether each part may be main text.

    If the page's longest article has as much text as main has outside of
    articles, the articles are the main text; otherwise it is all that main holds.
    """
    articles, beside = Counter(), 0
    for text, furniture, article, in_main in parts:
        if not furniture and article:
            articles[article] += len(text)
        elif not furniture and in_main:
            beside += len(text)
    if articles and max(articles.values()) >= beside:
        return [not furniture and article > 0 for _, furniture, article, _ in parts]
    return [not furniture and (in_main or not beside) for _, furniture, _, in_main in parts]


def cut(html: str | None, marks: bool = True) -> tuple[list[str], list[int], list[int], list[int], list[int], int]:
    """The parts of a page that may be main text, and the containers that hold any of them.

    A container has its hash, its first part and the end of its last, and the hash of
    the main text outside of it. That tells pages with the same container apart;
    copies of one page share it. The last value is the hash of the whole main text.
    """
    page = Page(html or "", marks)
    runs = [(" ".join("".join(pieces).split()), *place) for pieces, *place in page.runs]
    texts, before, sums = [], [0], [0]  # before: main parts before each run; sums: of the hashes of main parts
    for (text, *_), is_main in zip(runs, main_parts(runs) if marks else [True] * len(runs), strict=True):
        if is_main and text:
            texts.append(text)
            sums.append(sums[-1] + xxhash.xxh64_intdigest(text))
        before.append(len(texts))
    held = {(code, before[first], before[end]) for code, first, end in page.containers if before[first] < before[end]}
    codes, firsts, ends = zip(*sorted(held)) if held else ((), (), ())

    def signed(number: int) -> int:
        return (number & BITS) - 2**63

    return (texts, list(codes), list(firsts), list(ends),
            [signed(sums[-1] - sums[end] + sums[first]) for first, end in zip(firsts, ends)], signed(sums[-1]))


def host(url: str) -> F.Column:
    """The host of a URL column in lower case; null without one."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1), F.lit("")))


def extract(pages: DataFrame, min_pages: int = 10, min_share: float = 0.05, marks: bool = True) -> DataFrame:
    """The main text of each page: page_id, url, text, n_template (parts deleted as the host's template).

    A container is a template if it recurs with different main text around it on
    ``min_share`` of the host's pages, and on ``min_pages`` at least. Text within a
    block has single spaces; blocks are joined by one. A page without main text, a
    null page too, has an empty text. Pages without a URL count as one host. Without
    ``marks``, tags, roles and class names tell nothing and only templates go.
    """
    parts = map_texts(pages.select("page_id", "url", "html"), "html", lambda: lambda html: cut(html, marks),
                      "texts array<string>, element array<bigint>, first array<int>, end array<int>, "
                      "outside array<bigint>, content long")
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()).withColumn("host", host("url")), "page_text")
    elements = parts.select("row", "host", F.inline(F.arrays_zip("element", "first", "end", "outside")))
    sizes = (parts.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
             .select(F.col("host").alias("of_host"), "pages"))
    templates = (elements.select("host", "element", "outside").distinct().groupBy("host", "element").count()
                 .where(F.col("count") >= min_pages)
                 .join(sizes, F.col("host").eqNullSafe(F.col("of_host"))).where(F.col("count") >= min_share * F.col("pages"))
                 .select("of_host", F.col("element").alias("of_element")))
    # Stored, so that its size is known when its join with the texts is planned: a small table needs no shuffle of them.
    deleted = stored(elements.join(templates, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("element") == F.col("of_element")))
                     .groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("deleted")), "page_templates")

    def kept(text: F.Column, place: F.Column) -> F.Column:
        return ~F.exists("deleted", lambda d: (d["first"] <= place) & (place < d["end"]))

    left = F.when(F.col("deleted").isNull(), F.col("texts")).otherwise(F.filter("texts", kept))
    return (parts.join(deleted, "row", "left")
            .select("page_id", "url", F.array_join(left, " ").alias("text"), (F.size("texts") - F.size(left)).alias("n_template")))
