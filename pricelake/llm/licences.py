"""Licence texts and notices, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, layout, copyright lines
and spellings that mean the same. The canonical form drops these differences,
so a licence is known by one digest. Digests are taken of a whole text and of
each of its lines (a notice such as "Released under the MIT License." is a
line of its own) and joined to those of the known texts.
"""

from __future__ import annotations

import hashlib
import re
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import map_texts

# Spellings that count as the same word.
SAME_WORD = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization",
    "authorised": "authorized", "favour": "favor", "fulfil": "fulfill", "initialise": "initialize",
    "judgement": "judgment", "labelling": "labeling",
    "licence": "license", "licenced": "licensed",
    "organisation": "organization", "practise": "practice",
    "programme": "program", "recognise": "recognize", "utilisation": "utilization", "whilst": "while",
    "wilful": "willful",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Wordings that differ between copies of one licence text: a pattern and what stands in its place elsewhere.
WORDINGS = [
    # Without the instructions after the terms.
    (r"\s*END OF TERMS AND CONDITIONS(?s:.*)", ["", "\nEND OF TERMS AND CONDITIONS"]),
    (r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA", [
        "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
        "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>"]),
    (r"https://", ["http://"]),
    (r"Copyright \[yyyy\] \[name of copyright owner\]", [""]),  # filled in, it is a copyright line
    (r"\ABSD \d-Clause License\s", [""]),
    (r"(?m)^(?=Redistribution and use in)", ["All rights reserved.\n"]),
    (r"(?m)^\d\. (?=Redistributions|Neither)", [""]),
    (r"COPYRIGHT HOLDER OR", ["COPYRIGHT OWNER OR", "COPYRIGHT HOLDERS OR"]),
]

# Identifiers of known licences with short texts and the notices that stand for them.
KNOWN_TEXTS = [
    ("MIT", MIT),
    ("MIT", "MIT License " + MIT),
    ("MIT", "The MIT License (MIT) " + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", ISC),
    ("ISC", "ISC License " + ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

COPYRIGHT_LINE = re.compile(r"\s*(?:copyright\b|\(c\)|©).*\b(?:\d{4}|all rights reserved)\b.*", re.IGNORECASE)
TERMS = re.compile(r"[^\W_]+")


def wordings(text: str) -> set[str]:
    """A licence text in all its known wordings."""
    found = {text}
    for pattern, others in WORDINGS:
        found |= {re.sub(pattern, other, t) for t in found for other in others}
    return found


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of KNOWN_TEXTS and of the full texts in ``licence_texts``, in all wordings.

    A file is named by its licence; after a ``~`` follows what tells two texts of one licence apart.
    """
    files = sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return KNOWN_TEXTS + [(f.name.removesuffix(".txt").partition("~")[0], text)
                          for f in files if f.name.endswith(".txt") for text in sorted(wordings(f.read_text("utf-8")))]


def canonical(text: str) -> str:
    """The words of a text in lower case and one spelling, without punctuation and copyright lines."""
    lines = (line for line in text.split("\n") if not COPYRIGHT_LINE.fullmatch(line))
    return " ".join(SAME_WORD.get(w, w) for line in lines for w in TERMS.findall(line.lower()))


def digest(text: str) -> str | None:
    """The digest of a text's canonical form; None if nothing is left of it."""
    form = canonical(text)
    return hashlib.blake2b(form.encode(), digest_size=16).hexdigest() if form else None


def text_digests(text: str | None) -> tuple[str | None, list[str]]:
    """The digests of a whole text and of its lines."""
    lines = (text or "").split("\n")
    whole = digest(text or "")
    return whole, [d for d in map(digest, lines) if d] if len(lines) > 1 else [d for d in [whole] if d]


def find_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_licence, notices, licensed.

    text_licence is the licence whose text the whole document is (null if none),
    notices the sorted licences that one of its lines names. A null or empty
    text has neither. ``known`` is a list of (licence, text), by default
    ``known_texts()``, that the Spark driver digests and sends to all tasks; of two licences with the same text, the
    first counts.
    """
    licences = {digest(text): licence for licence, text in reversed(known_texts() if known is None else known)}
    table = F.broadcast(docs.sparkSession.createDataFrame(list(licences.items()), "digest string, licence string"))
    found = map_texts(docs.select("doc_id", "text"), "text", lambda: text_digests, "whole string, lines array<string>")
    digests = (found.withColumn("row", F.monotonically_increasing_id())
               .select("row", "doc_id", F.posexplode(F.concat(F.array("whole"), "lines")).alias("line", "digest")))
    whole = F.col("line") == 0  # the other digests are those of lines
    return (digests.join(table, "digest", "left").groupBy("row", "doc_id")
            .agg(F.max(F.when(whole, F.col("licence"))).alias("text_licence"),
                 F.sort_array(F.collect_set(F.when(~whole, F.col("licence")))).alias("notices"))
            .select("doc_id", "text_licence", "notices",
                    (F.col("text_licence").isNotNull() | (F.size("notices") > 0)).alias("licensed")))
