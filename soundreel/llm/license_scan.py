"""Licence scan: Dice coefficient over word bigrams against licence templates.

Short licence notices and full licence texts are looked for anywhere in a text, whatever
its line breaks and whatever stands around them. A text that reaches a coefficient t with
a template of m bigrams somewhere holds at least m * t / (2 - t) of them. Few texts do,
and only in those are windows of the word sequence scored, of at most (2 - t) / t times
the template's length.

Defined results: null and empty texts match nothing; repeated rows each give their own
rows; of overlapping passages the one that shares most bigrams with its template stays,
and ties between templates go to the smaller name. Windows are chosen with repeated word
pairs counted each time and then scored exactly, so a passage that repeats pairs of its
template may get a window slightly below its best, or none if its best barely qualifies.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8
#: Characters of words, and all others.
WORD, OTHER = "[\\p{L}\\p{N}]", "[^\\p{L}\\p{N}]"

# Notices and licence texts as their publishers word them.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    "AGPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details.""",
    "BSD-2-Clause text": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "BSD-3-Clause text": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "BSD notice": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0 notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 header": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "LGPL-2.1 header": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.""",
    "LGPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.""",
    "MIT notice": "Released under the MIT License.",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
# Longer licence texts lie in files named after them.
TEMPLATES |= {file.stem: file.read_text(encoding="utf-8") for file in (Path(__file__).parent / "licenses").glob("*.txt")}


def _bigrams(words: str) -> Column:
    """The pairs of neighbouring words in their order, as 64-bit hashes."""
    left, right = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words))
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def _among(pairs: Iterable[int]) -> str:
    """The bigrams as an SQL list, in which Spark looks values up by hash."""
    return f"({', '.join(f'{p}L' for p in sorted(set(pairs)))})"


def _apart(windows: Column) -> Column:
    """Windows that do not overlap, taken in descending order."""
    def take(kept: Column, w: Column) -> Column:
        return F.when(F.exists(kept, lambda k: (k["first"] <= w["last"]) & (w["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(w)))

    return F.aggregate(F.sort_array(windows, asc=False), F.slice(windows, 1, 0), take)


def _likely_templates(known: list[list[int]], least: list[int]) -> Column:
    """Places of the templates of which ``found`` holds enough bigrams for the coefficient."""
    enough = [
        F.when((F.size("found") >= n) & (F.size(F.array_intersect("found", F.expr(f"array{_among(pairs)}"))) >= n), F.lit(place))
        for place, (pairs, n) in enumerate(zip(known, least))
    ]
    return F.filter(F.array(*enough), lambda place: place.isNotNull())


def _template_windows(found: DataFrame, known: list[list[int]], least: list[int], min_dice: float) -> DataFrame:
    """Adds ``windows``: for each likely template, where ``pairs`` reach the coefficient with it.

    A best window starts and ends with a run of template bigrams, as it only gains by
    dropping others from its ends or by taking in the rest of a run. So each run is tried
    as a start, with the end that suits it best.
    """
    reach = (2 - min_dice) / min_dice
    of = lambda values, t: F.get(F.array(*map(F.lit, values)), t["place"])
    lengths, longest, sizes = [len(p) for p in known], [math.floor(len(p) * reach + 1e-9) for p in known], [len(set(p)) for p in known]
    cases = " ".join(f"when {place} then filter(transform(pairs, (p, i) -> if(p in {_among(pairs)}, i, null)), i -> i is not null)" for place, pairs in enumerate(known))
    hits = found.withColumn("hits", F.expr(f"transform(likely, t -> named_struct('place', t, 'at', case t {cases} end))"))

    def runs(t: Column) -> Column:
        at = t["at"]
        ranked = F.transform(at, lambda x, i: F.struct(x.alias("at"), i.alias("rank"), F.get(at, i - 1).alias("before"), F.get(at, i + 1).alias("after")))
        starts = F.filter(ranked, lambda h: h["before"].isNull() | (h["before"] < h["at"] - 1))
        ends = F.filter(ranked, lambda h: h["after"].isNull() | (h["after"] > h["at"] + 1))
        joined = F.zip_with(starts, ends, lambda a, b: F.struct(a["at"].alias("first"), b["at"].alias("last"), a["rank"].alias("low"), b["rank"].alias("high")))
        return F.struct(t["place"].alias("place"), at.alias("at"), joined.alias("runs"))

    def tried(t: Column) -> Column:
        def best_end(a: Column, i: Column) -> Column:
            # Between two runs lies another bigram, so a window has at most half as many runs as bigrams.
            near = F.filter(F.slice(t["runs"], i + 1, (of(longest, t) / 2).cast("int") + 1), lambda b: b["last"] - a["first"] < of(longest, t))
            ends = F.transform(near, lambda b: F.struct(
                (F.least(b["high"] - a["low"] + 1, of(lengths, t)) / (b["last"] - a["first"] + 1 + of(lengths, t))).alias("likeness"),
                (-b["last"]).alias("nearest"), b["high"].alias("high"),
            ))
            best = F.array_max(ends)
            return F.struct(a["first"].alias("first"), (-best["nearest"]).alias("last"), a["low"].alias("low"), best["high"].alias("high"))

        windows = F.filter(F.transform(t["runs"], best_end), lambda w: w["high"] - w["low"] + 1 >= of(least, t))
        return F.struct(t["place"].alias("place"), t["at"].alias("at"), windows.alias("windows"))

    def scored(t: Column) -> Column:
        def score(w: Column) -> Column:
            both = F.size(F.array_distinct(F.transform(F.slice(t["at"], w["low"] + 1, w["high"] - w["low"] + 1), lambda x: F.get("pairs", x))))
            n = F.size(F.array_distinct(F.slice("pairs", w["first"] + 1, w["last"] - w["first"] + 1)))
            return F.struct((2 * both / (n + of(sizes, t))).alias("dice"), (-w["first"]).alias("earlier"), both.alias("both"), (-t["place"]).alias("place"), w["first"].alias("first"), w["last"].alias("last"))

        return F.filter(F.transform(t["windows"], score), lambda w: w["dice"] >= min_dice)

    # One column after the other, so that each is worked out once.
    tries = hits.withColumn("hits", F.transform("hits", runs)).withColumn("hits", F.transform("hits", tried))
    return tries.withColumn("scored", F.transform("hits", scored)).withColumn("windows", F.flatten(F.transform("scored", _apart))).drop("hits", "scored")


def scan_licenses(docs: DataFrame, text: str = "text", templates: Mapping[str, str] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id, line, license, dice, passage``: each matching passage with its best template.

    ``line`` counts from 1; 0 stands for a passage over several lines. No rows are
    shuffled: the templates, a short list, are part of the expression.
    """
    bodies = docs.sparkSession.createDataFrame(sorted(templates.items()), "license string, body string")
    rows = bodies.select("license", F.array_remove(F.split(F.lower("body"), f"{OTHER}+"), "").alias("words")).select("license", _bigrams("words").alias("pairs")).collect()
    names, known = zip(*[(r["license"], r["pairs"]) for r in sorted(rows) if r["pairs"]])
    least = [math.ceil(len(set(p)) * min_dice / (2 - min_dice) - 1e-9) for p in known]

    words = docs.select("doc_id", F.col(text).alias("text"), F.array_remove(F.split(F.lower(text), f"{OTHER}+"), "").alias("words"))
    every = _among(p for pairs in known for p in pairs)
    found = words.select("doc_id", "text", _bigrams("words").alias("pairs")).select("doc_id", "text", F.expr(f"array_distinct(filter(pairs, p -> p in {every}))").alias("found"))
    likely = found.select("doc_id", "text", _likely_templates(known, least).alias("likely"))
    # An outer explode: a filter on the column itself would work it out once more.
    likely = likely.select("doc_id", "text", F.explode_outer(F.array(F.when(F.size("likely") > 0, F.col("likely")))).alias("likely")).filter("likely is not null")

    # Each word with what follows it, so that a passage is given as it stands in the text.
    pieces = likely.withColumn("pieces", F.regexp_extract_all("text", F.lit(f"{WORD}+{OTHER}*"), F.lit(0)))
    pairs = pieces.withColumn("words", F.transform("pieces", lambda p: F.lower(F.regexp_extract(p, f"^{WORD}+", 0)))).withColumn("pairs", _bigrams("words"))
    windows = _template_windows(pairs, known, least, min_dice)
    ranked = F.transform("windows", lambda w: F.struct(w["both"].alias("both"), w["dice"].alias("dice"), w["place"].alias("place"), w["first"].alias("first"), w["last"].alias("last")))
    best = windows.withColumn("windows", ranked).select("doc_id", "text", "pieces", F.explode_outer(_apart(F.col("windows"))).alias("w")).filter("w is not null")
    before = F.concat(F.regexp_extract("text", f"^{OTHER}*", 0), F.array_join(F.slice("pieces", 1, F.col("w.first")), ""))
    passage = F.regexp_replace(F.array_join(F.slice("pieces", F.col("w.first") + 1, F.col("w.last") - F.col("w.first") + 2), ""), "\\s+$", "")
    placed = best.select("doc_id", F.size(F.split(before, "\n")).alias("line"), F.get(F.array(*map(F.lit, names)), -F.col("w.place")).alias("license"), "w.dice", passage.alias("passage"))
    return placed.withColumn("line", F.when(F.contains("passage", F.lit("\n")), 0).otherwise(F.col("line")))


def licenses_of_documents(spark, root: str) -> DataFrame:
    """Every licence notice or text in the documents."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
