"""Find licence notices in documents with DataFrame functions alone.

Texts and notices are read as lower-case words without ASCII punctuation and compared by hashed
three-word shingles. Overlapping windows of a text and of a notice have MinHash values in bands; a band
in common proposes the notice. The share of the notice's shingles that the text holds decides. Short
notices have windows of a single shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.common import read_table

#: Customary wording of common licence notices, and the texts of short licences without names and years.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of "
    "the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
    'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
    "CONDITIONS OF ANY KIND, either express or implied.",
    "MIT": "Released under the MIT License",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "All rights reserved": "All rights reserved.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0",
    "CC-BY-ND-4.0 short": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0 short": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0 short": "Licensed under CC BY-NC-ND 4.0",
    "CC-BY-NC-4.0 long": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-NC-SA-4.0": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-NC-ND-4.0": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "CC0-1.0": "Licensed under CC0 1.0",
    "CC0-1.0 name": "CC0 1.0 Universal",
    "CC0-1.0 text": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
    "this work",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL header": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "AGPL header": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
    "published by the Free Software Foundation",
    "ISC": "Released under the ISC License",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD short": "Released under the BSD License",
    "MPL-2.0 short": "licensed under the Mozilla Public License, version 2.0",
    "MIT whole text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN "
    "THE SOFTWARE.",
    "ISC whole text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE "
    'SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE.",
    "BSD-2-Clause whole text": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above "
    "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, "
    "BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT "
    "(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE.",
    "BSD-3-Clause third clause": "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.",
    "Zlib whole text": "This software is provided 'as-is', without any express or implied warranty. In no event will the "
    "authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
    "this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject "
    "to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you "
    "wrote the original software. If you use this software in a product, an acknowledgment in the product documentation "
    "would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be "
    "misrepresented as being the original software. 3. This notice may not be removed or altered from any source "
    "distribution.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
    "purpose, commercial or non-commercial, and by any means.",
    "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
    'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
    "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to "
    "whom the Software is furnished to do so",
}

WIDTH = 3
#: Notices with fewer shingles than SHORT have windows of one shingle. Changing, adding or leaving out
#: words breaks two or more shingles in a row, so where three quarters of SHORT or more are left, WINDOW
#: of them follow each other, and that window has all its bands in common with the notice. A window in
#: which one shingle differs still shares a band with a chance of 59%, which helps where less has to be left.
SHORT, WINDOW = 12, 4


def _once(value: Column) -> Column:
    """Compute a column here, not anew in every expression that uses it (a generator of one row)."""
    return F.explode(F.array(value))


def _words(text: Column) -> Column:
    separators = r"[\x00-/:-`{-\x7F]+"
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), separators), lambda w: w != "")


def _shingles(words: str) -> Column:
    """Hash of every run of WIDTH words of an array column."""
    ends = F.size(words) - WIDTH
    at = lambda i, k: F.get(words, i + k)
    hashed = lambda i: F.xxhash64(*(at(i, k) for k in range(WIDTH)))
    return F.when(ends >= 0, F.transform(F.sequence(F.lit(0), ends), hashed)).otherwise(F.array().cast("array<bigint>"))


def _bands(hashes: str) -> Column:
    """One band of every window, from the first shingle to the last whole window.

    A band holds two MinHash values: the least hash, and the least in the opposite order.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(1)))
    window = lambda i: F.slice(hashes, i, WINDOW)
    return F.transform(starts, lambda i: F.xxhash64(F.array_min(window(i)), F.array_max(window(i))))


def _with_bands(texts: DataFrame) -> DataFrame:
    """Add ``shingles`` and the ``bands`` of their windows to rows with ``text``: two a window, of different hashes."""
    hashed = texts.withColumn("words", _once(_words(F.col("text")))).withColumn("shingles", _once(_shingles("words")))
    hashed = hashed.withColumn("again", _once(F.transform("shingles", lambda s: F.xxhash64(s))))
    return hashed.withColumn("bands", _once(F.concat(_bands("shingles"), _bands("again")))).drop("text", "words", "again")


def scan_notices(docs: DataFrame, notices: DataFrame, least_share: float = 0.75) -> DataFrame:
    """``doc_id, name, share`` for every notice (``name, text``) that a document holds.

    ``share`` is the part of the notice's distinct shingles that the document has, ``least_share`` at
    least. A notice goes when all that the document has of it also belongs to another of which it has more,
    or as much and a greater share: the first words of a licence beside its whole text, or another version.
    Whole texts are searched. Null and empty texts hold none, notices of fewer than three words are never
    found, and repeated rows are reported once each. ``notices`` is a small table (hundreds of licences): it
    is sent to all tasks as one value, so texts are neither exploded nor shuffled.
    """
    known = _with_bands(notices.select("name", "text")).where(F.size("shingles") > 0)
    short, wanted = F.size("shingles") < SHORT, F.array_distinct("shingles")
    known = known.select("name", wanted.alias("wanted"), short.alias("short"), F.when(short, wanted).otherwise(F.array_distinct("bands")).alias("keys"))
    keys = lambda of: known.where(of).select(F.explode("keys").alias("key")).agg(F.collect_set("key")).scalar()
    table = known.agg(F.collect_list(F.struct("name", "wanted", "short", "keys"))).scalar()

    hits = F.struct(
        F.array_intersect(keys(F.col("short")), "shingles").alias("short"), F.array_intersect(keys(~F.col("short")), "bands").alias("long")
    )
    proposed = _with_bands(docs.select("doc_id", "text")).select("doc_id", "shingles", _once(hits).alias("hits"))
    proposed = proposed.where((F.size("hits.short") > 0) | (F.size("hits.long") > 0)).withColumn("known", table)

    is_hit = lambda n: F.arrays_overlap(n["keys"], F.when(n["short"], F.col("hits.short")).otherwise(F.col("hits.long")))
    held = lambda n: F.array_intersect(n["wanted"], F.col("shingles"))
    measured = F.transform(F.filter("known", is_hit), lambda n: F.struct(n["name"].alias("name"), n["wanted"].alias("wanted"), held(n).alias("held")))
    shared = F.transform(measured, lambda n: n.withField("share", F.size(n["held"]) / F.size(n["wanted"])))
    found = proposed.select("doc_id", _once(F.filter(shared, lambda n: n["share"] >= least_share)).alias("found"))
    extent = lambda n: F.struct(F.size(n["held"]), n["share"])
    covers = lambda other, n: (extent(other) > extent(n)) & (F.size(F.array_except(n["held"], other["wanted"])) == 0)
    best = F.filter("found", lambda n: ~F.exists("found", lambda other: covers(other, n)))
    return found.select("doc_id", F.explode(best).alias("hit")).select("doc_id", "hit.name", "hit.share")


def licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    notices = spark.createDataFrame(list(NOTICES.items()), "name string, text string")
    return scan_notices(read_table(spark, tables_dir, "documents"), notices)
