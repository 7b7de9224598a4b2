"""Finding licence notices inside documents.

Templates and documents are reduced to selected fingerprints of neighbouring words (winnowing).  An inverted
index of the templates' fingerprints picks candidates, and an alignment within a band around the place where
they meet tells how much of the template is there, and where.  The words that name a licence and its version must
stand as they are: one other word there makes another licence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.features import split_words, word_hashes
from laborlens.llm.texts import mix, slices, utf8

#: Words in a fingerprint, and of how many neighbouring ones the least is kept.  A long text with a fifth of its words
#: changed still has a run of four words, in which TEXT_PRINTS find one.  A name is looked up by its first two words.
TEXT_PRINTS, NAME_PRINTS = (3, 2), (2, 1)
BAND = 8  # words by which the alignment may drift; a quarter of the template, if that is less
COVERAGE = 0.8  # share of a template's words that must be matched

#: Words consist of digits, letters and every byte outside ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission."""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
    IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
    PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
    TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""


def gnu_notice(name: str, version: str) -> str:
    """The notice that the licences of the GNU project ask for; it is the same for all but for name and version."""
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as
        published by the Free Software Foundation, either {{version {version} of the License}}, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
        of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {{{name}}} for more details."""


#: Notices as the licences' authors publish them, by SPDX identifier and form.  Braces hold what names a licence.
TEMPLATES = {
    "Apache-2.0 notice": """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "Apache-2.0 mention": "Licensed under the {Apache License, Version 2.0}.",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MIT mention": "Released under the {MIT License}.",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
    "BSD-2-Clause text": f"{BSD_START} {BSD_END}",
    "BSD-3-Clause text": f"{BSD_START} {BSD_CLAUSE} {BSD_END}",
    "BSD mention": "Released under the {BSD License}.",
    "BSD-2-Clause mention": "Released under the {BSD 2-Clause License}.",
    "BSD-3-Clause mention": "Released under the {BSD 3-Clause License}.",
    "GPL-2.0 notice": gnu_notice("GNU General Public License", "2"),
    "GPL-3.0 notice": gnu_notice("GNU General Public License", "3"),
    "LGPL-2.1 notice": gnu_notice("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0 notice": gnu_notice("GNU Lesser General Public License", "3"),
    "AGPL-3.0 notice": gnu_notice("GNU Affero General Public License", "3"),
    "GPL-2.0 mention": "This work is licensed under the {GNU General Public License, version 2}.",
    "GPL-3.0 mention": "This work is licensed under the {GNU General Public License, version 3}.",
    "MPL-2.0 notice": """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "LGPL-2.1 mention": "This work is licensed under the {GNU Lesser General Public License, version 2.1}.",
    "LGPL-3.0 mention": "This work is licensed under the {GNU Lesser General Public License, version 3}.",
    "AGPL-3.0 mention": "This work is licensed under the {GNU Affero General Public License, version 3}.",
    "MPL-2.0 mention": "Licensed under the {Mozilla Public License, version 2.0}.",
} | {
    # Creative Commons licences are named by the same parts in short and in full.
    f"CC-{code}-4.0 {form}": text
    for code, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
    for form, text in [("mention", f"Licensed under {{CC {code} 4.0}}."),
                       ("notice", f"This work is licensed under a {{Creative Commons {name} 4.0}} International License.")]
}


def fingerprints(hashes: np.ndarray, starts: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected fingerprints of all texts and the word at which each begins."""
    count = len(hashes) - gram + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.zeros(count, np.uint64)
    for i in range(gram):
        grams = mix(grams + hashes[i : i + count])
    inside = np.ones(count, bool)
    for i in range(1, gram):  # a fingerprint does not cross from one text into the next
        border = starts[1:-1] - i
        inside[border[(border >= 0) & (border < count)]] = False
    none = np.uint64(2**64 - 1)
    grams[~inside] = none
    padded = np.concatenate([np.full(window - 1, none), grams, np.full(window - 1, none)])
    least = np.lib.stride_tricks.sliding_window_view(padded, window).min(axis=1)
    chosen = np.zeros(count, bool)
    for i in range(window):
        chosen |= grams == least[i : i + count]
    at = np.flatnonzero(chosen & inside)
    return grams[at], at


def align(template: list[int], text: list[int], shift: int, band: int) -> tuple[int, int, int]:
    """Words matched, first word and end of the best local alignment in which a template's word i stands near i + shift.

    A match scores 2; a skipped or different word costs 1.
    """
    best, before = (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row = {}
        for at in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            score, matched, first = before.get(at - 1, (0, 0, at))
            cell = (score + 2, matched + 1, first) if text[at] == word else (score - 1, matched, first)
            for other in (before.get(at), row.get(at - 1)):
                if other and other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, *other[1:])
            if cell[0] > 0:
                row[at] = cell
                if cell[0] > best[0]:
                    best = (*cell, at + 1)
        before = row
    return best[1:]


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: hash, first byte and end, and where each text's words begin."""
    data, first, end, starts = split_words(texts, SEPARATORS)
    return word_hashes(data, first, end), first, end, starts


@dataclass
class Template:
    name: str
    words: list[int]
    named: list[tuple[int, int]]  # first word and end of what names the licence

    @classmethod
    def read(cls, name: str, text: str) -> Template:
        pieces = re.split("[{}]", text)  # every other piece stood in braces
        hashes, _, _, starts = hashed(pa.array(pieces, pa.string()))
        return cls(name, hashes.tolist(), [(int(starts[i]), int(starts[i + 1])) for i in range(1, len(pieces), 2)])

    def prints(self) -> dict[int, list[int]]:
        """The places of the template's fingerprints; where it names a licence, the first of the first name is enough."""
        own = np.array(self.words, np.uint64)
        values, at = fingerprints(own, np.array([0, len(own)]), *(NAME_PRINTS if self.named else TEXT_PRINTS))
        out = defaultdict(list)
        for value, place in zip(values.tolist(), at.tolist(), strict=True):
            if not self.named or place == self.named[0][0]:
                out[value].append(place)
        return out

    def is_named_in(self, text: list[int]) -> bool:
        """Whether all that names the licence stands in the text without a change."""
        return all(any(text[i : i + b - a] == self.words[a:b] for i in range(len(text) - b + a + 1)) for a, b in self.named)


def best_places(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of places (words matched, template, first word and end) that overlap, the one with most words; in the order of the text."""
    kept: list[tuple[int, int, int, int]] = []
    for place in sorted(set(found), key=lambda p: (-p[0], p[3] - p[2], p)):
        if all(place[3] <= other[2] or other[3] <= place[2] for other in kept):
            kept.append(place)
    return sorted(kept, key=lambda p: p[2])


def licence_matches(text: Column, templates: Mapping[str, str] = TEMPLATES) -> Column:
    """Licence notices found in a text: license, coverage of the template, and the characters from start to end.

    ``templates`` is small enough to go to every executor; braces in them hold the words that name a licence, which
    must not differ.  Where notices overlap, the one with most matching words is given.  Words are compared without
    regard to the case of A-Z and to punctuation.  A null or empty text has none, nor does any without templates.
    """
    notices = [Template.read(name, notice) for name, notice in templates.items()]
    indexes = []
    for kind, named in ((TEXT_PRINTS, False), (NAME_PRINTS, True)):
        index = defaultdict(list)
        for i, notice in enumerate(notices):
            if bool(notice.named) == named:
                for value, places in notice.prints().items():
                    index[value] += [(i, place) for place in places]
        indexes.append((kind, index, np.array(sorted(index), np.uint64)))
    fields = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])

    def found_in(part: pa.Array) -> list[list[dict]]:
        data, begins = utf8(part)
        hashes, first, end, starts = hashed(part)
        shifts = defaultdict(set)
        for kind, index, known in indexes:
            prints, at = fingerprints(hashes, starts, *kind)
            hit = np.isin(prints, known)
            for value, word in zip(prints[hit].tolist(), at[hit].tolist(), strict=True):
                row = int(np.searchsorted(starts, word, "right")) - 1
                for notice, place in index[value]:
                    shifts[row, notice].add(word - int(starts[row]) - place)
        found = defaultdict(list)
        for (row, i), places in shifts.items():
            last, notice = None, notices[i]
            band = min(BAND, max(1, len(notice.words) // 4))
            for shift in sorted(places):
                if last is not None and shift - last <= band // 2:
                    continue  # the alignment around the last shift covers this one
                last, low = shift, max(0, shift - band)
                text = hashes[starts[row] + low : min(starts[row + 1], starts[row] + shift + len(notice.words) + band)].tolist()
                if not notice.is_named_in(text):
                    continue
                matched, a, b = align(notice.words, text, shift - low, band)
                if matched >= COVERAGE * len(notice.words) and notice.is_named_in(text[a:b]):
                    found[row].append((matched, i, int(starts[row]) + low + a, int(starts[row]) + low + b))
        out: list[list[dict]] = [[] for _ in range(len(part))]
        for row, places in found.items():
            for matched, i, a, b in best_places(places):
                before = len(data[begins[row] : first[a]].tobytes().decode())
                out[row].append({"license": notices[i].name, "coverage": matched / len(notices[i].words), "start": before,
                                 "end": before + len(data[first[a] : end[b - 1]].tobytes().decode())})
        return out

    @F.arrow_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([found for part in slices(texts) for found in found_in(part)], pa.list_(fields))

    return run(text)


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in a document: doc_id, license, coverage, start and end."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return documents.select("doc_id", F.explode(licence_matches(F.col("text"))).alias("found")).select("doc_id", "found.*")
