"""Find known licences by the digest of their canonical text.

A document's whole text and each of its lines are brought to a canonical form
and looked up by digest, so only complete licence texts or notices match.
"""

from __future__ import annotations

from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.frames import ids_and_texts, lower_ascii, read_table

# Spellings that mean the same in licence texts.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "merchantibility": "merchantability",
    "per cent": "percent",
    "https": "http",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_END = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""
_BSD_CONDITIONS = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.""",
]
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""


def _bsd_texts(clauses: int) -> list[tuple[str, str]]:
    """The BSD licence with 2 or 3 clauses, with and without title, reservation of rights and clause numbers."""
    titles = ["", f"BSD {clauses}-Clause License", f"The {clauses}-Clause BSD License"]
    texts = []
    for title, rights, numbered in product(titles, ["", "All rights reserved."], [False, True]):
        conditions = [f"{i}. {c}" if numbered else c for i, c in enumerate(_BSD_CONDITIONS[:clauses], 1)]
        texts.append((f"BSD-{clauses}-Clause", "\n".join([title, rights, _BSD_GRANT, *conditions, _BSD_END])))
    return texts


def _text_files() -> list[tuple[str, str]]:
    """The long licences, one file each named by its identifier: the whole file, and without what follows the terms."""
    texts = []
    for file in resources.files("payrisk.llm").joinpath("licence_texts").iterdir():
        if file.name.endswith(".txt"):
            name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            texts += [(name, text), (name, terms), (name, terms + end)]
    return texts


# (SPDX identifier, complete text or notice)
KNOWN_LICENCES = [
    ("MIT", _MIT),
    ("MIT", "MIT License " + _MIT),
    ("MIT", "The MIT License (MIT) " + _MIT),
    ("ISC", _ISC_GRANT + _ISC_NOTICE + _ISC_END),
    ("ISC", "ISC License " + _ISC_GRANT + _ISC_NOTICE + _ISC_END),
    ("0BSD", _ISC_GRANT + _ISC_END),
    ("0BSD", "BSD Zero Clause License " + _ISC_GRANT + _ISC_END),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *_bsd_texts(2),
    *_bsd_texts(3),
    *_text_files(),
]


def canonical_line(line: Column) -> Column:
    """A line in lower case with single spaces for punctuation and with one spelling; '' for a copyright line.

    A copyright line starts with "copyright", "(c)" or the sign and names a year or a holder.
    """
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}\x{A9}]+", " "))
    words = F.when(words.rlike(r"^(copyright|\x{A9}|c (copyright|\d{4}))( |$)(?!(notice|holder|owner|law|licen[cs]e|line|on the|also means)s? )"), F.lit("")).otherwise(words)
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    for other, usual in EQUIVALENT.items():
        padded = F.replace(padded, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(padded)


def canonical_digest(lines: Column) -> Column:
    """SHA-256 of the canonical lines that are not empty, joined by spaces; null when nothing is left."""
    text = F.array_join(F.filter(lines, lambda x: x != ""), " ")
    return F.when(text != "", F.sha2(text, 256))


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN_LICENCES) -> DataFrame:
    """license_id and digest of each known text."""
    texts = spark.createDataFrame(known, "license_id string, text string")
    lines = F.transform(F.split("text", "\n"), canonical_line)
    return texts.select("license_id", canonical_digest(lines).alias("digest")).distinct()


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per known licence text found: doc_id, line_no (from 1; 0 for the whole text), license_id.

    known has license_id and digest. Null or empty texts contain nothing. A
    one-line document that is a licence is listed as a whole text and as line 1.
    Rows that repeat a doc_id are listed each. The canonical forms are made
    once per document.
    """
    lines = F.transform(F.split("text", "\n"), canonical_line)
    forms = ids_and_texts(docs).where("text is not null").select("doc_id", lines.alias("lines"))
    digests = F.concat(F.array(canonical_digest(F.col("lines"))), F.transform("lines", lambda x: F.when(x != "", F.sha2(x, 256))))
    found = forms.select("doc_id", F.posexplode(digests).alias("line_no", "digest")).where("digest is not null")
    return found.join(known, "digest").select("doc_id", "line_no", "license_id")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_digests(spark))
