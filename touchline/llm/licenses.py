"""Licence scan: cosine similarity to known notices, and inheritance from licence files in parent folders."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import staged

# Short notices as they stand in files, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0 Universal"),
)


def gnu_header(subject: str, licence: str, version: str, later: bool) -> tuple[str, str]:
    """The first paragraph of the notice in files under a GNU licence, and the whole notice."""
    which = f"either version {version} of the License, or (at your option) any later version" if later else f"version {version} of the License"
    terms = (f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} "
             f"as published by the Free Software Foundation, {which}.")
    return terms, (f"{terms} This {subject} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                   f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {licence} for more details. You should have "
                   f"received a copy of the GNU {licence} along with this {subject}. If not, see <https://www.gnu.org/licenses/>.")


HEADERS = tuple(
    (f"{name}-{'or-later' if later else 'only'}", text)
    for name, subject, licence, version in (
        ("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"),
        ("LGPL-2.1", "library", "Lesser General Public License", "2.1"), ("LGPL-3.0", "library", "Lesser General Public License", "3"),
        ("AGPL-3.0", "program", "Affero General Public License", "3"))
    for later in (False, True) for text in gnu_header(subject, licence, version, later))

# The headings of long licence texts.
HEADINGS = (
    ("GPL-1.0-only", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.0-only", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
)

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution. """
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Short licences in full. Some share sentences with each other, so a whole text counts before a notice in it.
TEXTS = (
    ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER),
    ("MIT", """MIT License. Copyright (c). Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),
to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
)
BSD_HEADERS = (("BSD-3-Clause", BSD_TERMS), ("BSD-3-Clause", BSD_TERMS + BSD_NAMES))
TEMPLATES = NOTICES + HEADERS + HEADINGS + BSD_HEADERS + TEXTS
COMMON_WORDS = frozenset("a and any are by for from in into is it of on or that the this to under with without you".split())
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense|notice)[^/]*$"
# The line that names a file's licence exactly; several can be joined by OR, AND and WITH.
SPDX_LINE = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+(?:(?: (?:OR|AND|WITH) |[()])*[A-Za-z0-9.+-]+)*\)?)"
# Two licences begin alike; the longer one has this in addition.
BINARY_FORM, NO_ENDORSEMENT = r"(?i)\bbinary\W+form\W+must\W+reproduce\b", r"(?i)\bneither\W+the\W+names?\W+of\b"
BETWEEN_WORDS = r"[^0-9a-z]+"
BETWEEN_PARAGRAPHS = r"\R[^\p{L}\p{N}]*\R"  # also lines with nothing but comment signs


def notice_weights(notices: Sequence[tuple[str, str]], least: float) -> tuple[list[tuple[int, str, str, float, float]], float, str]:
    """TF-IDF weights of the notices' words: notice number, licence, word, its unit-length weight and its idf.

    Also the idf of words in no notice, and a pattern for texts that may reach the least
    similarity: those with one of the longest words of a notice, without which the cosine stays below it.
    Long words are rarer in other texts.
    """
    words = [Counter(w for w in re.split(BETWEEN_WORDS, text.lower()) if w and w not in COMMON_WORDS) for _, text in notices]
    seen = Counter(w for each in words for w in each)
    idf = {w: math.log((1 + len(notices)) / (1 + n)) + 1 for w, n in seen.items()}
    rows, telling = [], set()
    for k, (each, (licence, _)) in enumerate(zip(words, notices, strict=True)):
        length = math.sqrt(sum((n * idf[w]) ** 2 for w, n in each.items()))
        weights = {w: n * idf[w] / length for w, n in each.items()}
        rows += [(k, licence, w, x, idf[w]) for w, x in weights.items()]
        rest = 1.0
        for w, x in sorted(weights.items(), key=lambda p: (-len(p[0]), p[0])):
            if rest < least**2:
                break
            telling.add(w)
            rest -= x * x
    return rows, math.log(1 + len(notices)) + 1, rf"(?i)(?<![0-9a-z])(?:{'|'.join(sorted(telling))})(?![0-9a-z])"


def stated_licences(files: DataFrame, notices: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """path, licence and similarity for the files of (path, text) that state a licence.

    A line with an SPDX identifier says it exactly, with a similarity of 1; the first of a file counts. Else
    every line, every paragraph and the whole text are compared with every notice by the cosine
    of their TF-IDF vectors, where a word's rarity is that among the notices. The closest counts if
    it reaches `least`, one of TEXTS before any other; ties go to the first licence by name.
    """
    in_full = [k for k, notice in enumerate(notices) if notice in TEXTS]
    rows, unknown, pattern = notice_weights(notices, least)
    known = files.sparkSession.createDataFrame(rows, "notice int, licence string, word string, weight double, idf double")
    parts = files.where(F.col("text").rlike(pattern)).select(
        "path", F.posexplode(F.filter(F.array_distinct(F.concat(F.split("text", r"\R"), F.split("text", BETWEEN_PARAGRAPHS), F.array("text"))), lambda part: part.rlike(pattern))).alias("part", "words"))
    vocabulary = sorted({row[2] for row in rows})
    whole_words = r"(?i)(?<![0-9a-z])(?:{})(?![0-9a-z])".format
    known_words = F.regexp_count("words", F.lit(whole_words("|".join(vocabulary))))
    other_words = F.regexp_count("words", F.lit("(?i)[0-9a-z]+")) - known_words - F.regexp_count("words", F.lit(whole_words("|".join(sorted(COMMON_WORDS)))))
    parts = parts.where(other_words * least**2 <= known_words * known_words)  # with more other words, no cosine reaches `least`
    counts = (parts.select("path", "part", F.explode(F.split(F.lower("words"), BETWEEN_WORDS)).alias("word"))
              .where((F.col("word") != "") & ~F.col("word").isin(*COMMON_WORDS))
              .groupBy("path", "part", "word").agg(F.count(F.lit(1)).alias("n")))
    rarity = known.select("word", "idf").distinct()
    weighed = counts.join(F.broadcast(rarity), "word", "left").withColumn("x", F.col("n") * F.coalesce("idf", F.lit(unknown))).drop("idf")
    by_word = known.groupBy("word").agg(F.collect_list(F.struct("notice", "licence", "weight")).alias("in"))  # of the notices alone
    lengths = weighed.groupBy("path", "part").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"))
    products = (weighed.join(F.broadcast(by_word), "word").select("path", "part", "x", F.inline("in"))
                .groupBy("path", "part", "notice", "licence").agg(F.sum(F.col("x") * F.col("weight")).alias("product")))
    alike = (products.join(lengths, ["path", "part"]).withColumn("similarity", F.round(F.col("product") / F.col("length"), 6))
            .where(F.col("similarity") >= least)
            .groupBy("path").agg(F.min(F.struct((~F.col("notice").isin(in_full)).alias("part"), (-F.col("similarity")).alias("s"), "licence")).alias("best"))
            .select("path", "best.licence", (-F.col("best.s")).alias("similarity")))
    exact = files.where(F.col("text").rlike(SPDX_LINE) | F.col("text").rlike(BINARY_FORM)).select(
        "path", F.regexp_extract("text", SPDX_LINE, 1).alias("named"), (~F.col("text").rlike(NO_ENDORSEMENT)).alias("two clauses")).groupBy("path").agg(
        F.max("named").alias("named"), F.max("two clauses").alias("two clauses"))
    named = F.when(F.col("named") != "", F.col("named"))
    bsd = F.when((F.col("licence") == "BSD-3-Clause") & F.col("two clauses"), "BSD-2-Clause").otherwise(F.col("licence"))
    return alike.join(exact, "path", "full").select(
        "path", F.coalesce(named, bsd).alias("licence"), F.when(named.isNotNull(), 1.0).otherwise(F.col("similarity")).alias("similarity")
    ).where("licence is not null")


def folder_of(path: str = "path"):
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def licence_scan(files: DataFrame, notices: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Add licence, similarity and licence_from to files (path, text, ...): what each file is licensed under.

    A file that states a licence has that one, and licence_from is its own path. Any other takes
    that of the nearest folder upwards with a licence file (LICENSE, COPYING, NOTICE, UNLICENSE with
    any ending) that states one; of several in a folder the closest to its notice counts, then
    the first by path. Without one, all three are null.

    Null and empty texts state nothing. A null path inherits nothing and is not compared. Rows that
    repeat a path get the same licence. Columns of files with the new names are replaced, and text is dropped.
    """
    files = files.drop("licence", "similarity", "licence_from")
    stated = staged(stated_licences(files.select("path", "text").where("path is not null and text is not null"), notices, least), "licences")
    folders = (stated.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder_of().alias("above"))
               .agg(F.min(F.struct((-F.col("similarity")).alias("s"), F.col("path").alias("licence_from"), "licence")).alias("best"))
               .select("above", "best.licence", (-F.col("best.s")).alias("similarity"), "best.licence_from"))
    parts = F.split("folder", "/")
    upwards = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        files.where("path is not null").select(folder_of().alias("folder")).distinct()
        .select("folder", F.posexplode(F.array_distinct(upwards)).alias("depth", "above"))
        .join(folders, "above").groupBy("folder")
        .agg(F.max(F.struct("depth", "licence", "similarity", "licence_from")).alias("near")).select("folder", "near")
    )
    own = stated.select(F.col("path").alias("stated in"), F.struct("licence", "similarity", F.col("path").alias("licence_from")).alias("own"))
    return (
        files.drop("text").withColumn("folder of file", folder_of())
        .join(own, F.col("path") == F.col("stated in"), "left")
        .join(inherited.withColumnRenamed("folder", "folder above").withColumnRenamed("near", "licence above"), F.col("folder of file") == F.col("folder above"), "left")
        .select(*(c for c in files.columns if c != "text"),
                *(F.coalesce(F.col("own")[c], F.col("licence above")[c]).alias(c) for c in ("licence", "similarity", "licence_from")))
    )
