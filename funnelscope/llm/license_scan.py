"""Licence notices in texts, by likeness to templates.

A text is cut into its sentences and lines. Every run of consecutive ones, from a
single line to the whole text, is normalised (lower case, words of letters and
digits) and compared with licence templates by the Dice coefficient of their sets
of word bigrams, so a licence of many paragraphs is found inside a longer text.

A match shares a fixed part of a template's bigrams at least. Few texts hold so
many of any template, and only in those are runs looked at.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from funnelscope.llm.batches import bounded, strings

#: Licences whose full text is in the folder ``licenses``; that of AGPL-3.0 is put together from the GPL's text, for comparison only.
FULL_TEXTS = ("AGPL-3.0", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense")
_GNU = (("GPL-2.0", "", "program", "2"), ("GPL-3.0", "", "program", "3"), ("LGPL-2.1", "Lesser ", "library", "2.1"), ("LGPL-3.0", "Lesser ", "library", "3"), ("AGPL-3.0", "Affero ", "program", "3"))
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General
    Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""
_GNU_REST = """ This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details.
    You should have received a copy of the GNU {kind}General Public License along with this {work}. If not, see
    <https://www.gnu.org/licenses/>."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
    {third}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
    OF THE POSSIBILITY OF SUCH DAMAGE."""
_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission. """
#: Short notices and full texts of common licences, each under its SPDX name where it has one.
TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
        LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
        FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
        ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", """Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."""),
    ("BSD-2-Clause", _BSD.format(third="")),
    ("BSD-3-Clause", _BSD.format(third=_THIRD)),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.") for name, kind, _, version in _GNU[2:]),
    *((name, text.format(kind=kind, work=work, version=version)) for name, kind, work, version in _GNU for text in (_GNU_GRANT, _GNU_GRANT + _GNU_REST)),
    *((name, pkgutil.get_data(__package__, f"licenses/{name}.txt").decode()) for name in FULL_TEXTS),
)
#: Least Dice coefficient of a match.
THRESHOLD = 0.8
_WORD = re.compile(r"[^\W_]+")
_SENTENCE = re.compile(r"(?<=[.!?;])\s+|\n+")
_MATCH = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("dice", pa.float64())])


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


class LicenseTemplates:
    """Templates in the order of their sizes."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD):
        self.sets = sorted(((len(b), name, b) for name, text in templates if (b := bigrams(text))), key=lambda x: x[:2])
        self.sizes = [size for size, _, _ in self.sets]
        self.threshold = threshold
        # Dice is at most 2 min / (min + max), so the sizes of a match differ at most by this factor.
        self.factor = (2 - threshold) / threshold
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, (_, _, b) in enumerate(self.sets):
            for pair in b:
                self.holders[pair].append(i)

    def best(self, text: str) -> tuple[float, str] | None:
        """The closest template of a unit, if close enough; the first name of equals."""
        own = bigrams(text)
        first, last = bisect_left(self.sizes, len(own) / self.factor - 1e-9), bisect_right(self.sizes, len(own) * self.factor + 1e-9)
        scores = [(2 * len(own & other) / (len(own) + size), name) for size, name, other in self.sets[first:last]] if own else []
        good = [(-score, name) for score, name in scores if score >= self.threshold]
        return (-min(good)[0], min(good)[1]) if good else None

    def scan(self, text: str) -> list[tuple[str, int, int, float]]:
        """(license, start, end, Dice) of the matching runs, by place.

        Of runs that overlap, the one that shares most with its template is given, and others only if they name another
        licence by words that are mostly not the first one's.
        """
        shared = Counter(i for pair in bigrams(text) & self.holders.keys() for i in self.holders[pair])
        likely = [i for i, n in shared.items() if n >= self.sizes[i] / self.factor - 1e-9]
        if not likely:
            return []
        units = [(start, end, words) for start, end in _cut(text, _SENTENCE) if (words := _WORD.findall(text[start:end].lower()))]
        runs = sorted((*run, i) for i in likely for run in self._runs(i, shared[i], [words for _, _, words in units]))
        found, covered = [], defaultdict(list)
        for _, _, first, last, i in runs:
            start, end = units[first][0], units[last][1]
            score, name = self.best(text[start:end])
            matched = bigrams(text[start:end]) & self.sets[i][2]
            if not any(name == other or 2 * len(matched & pairs) > len(matched) for k in range(first, last + 1) for other, pairs in covered[k]):
                found.append((name, start, end, score))
                for k in range(first, last + 1):
                    covered[k].append((name, matched))
        return sorted(found, key=lambda x: (x[1], x[2], x[0]))

    def _runs(self, i: int, most: int, units: list[list[str]]) -> list[tuple[int, float, int, int]]:
        """(-shared bigrams, -Dice, first unit, last unit) of the runs closest to a template, none overlapping.

        ``most`` is how many of the template's bigrams the whole text holds.
        """
        size, _, wanted = self.sets[i]
        inner = [list(zip(words, words[1:])) for words in units]
        # With the pair that joins a unit to the one before it.
        joined = [[(before[-1], words[0]), *pairs] for before, words, pairs in zip([units[-1], *units], units, inner)]
        close = []
        for first in range(len(units)):
            own, common, last = set(inner[first]), set(wanted.intersection(inner[first])), first
            # What only the first unit adds: once all of it has come again, the run without that unit is no worse.
            alone = common | wanted.intersection(joined[first + 1][:1] if first + 1 < len(units) else ())
            grown = bool(common)
            while True:
                if grown and (dice := 2 * len(common) / (len(own) + size)) >= self.threshold:
                    close.append((-dice, last - first, first, len(common)))
                last += 1
                if last == len(units) or len(common) == most or len(own) > size * self.factor:
                    break
                alone.difference_update(inner[last] if last == first + 1 else joined[last])
                if not alone:
                    break
                before = len(common)
                own.update(joined[last])
                common.update(wanted.intersection(joined[last]))
                grown = len(common) > before
        runs, taken = [], set()
        for dice, more, first, n in sorted(close):
            if taken.isdisjoint(range(first, first + more + 1)):
                taken.update(range(first, first + more + 1))
                runs.append((-n, dice, first, first + more))
        return runs


def _cut(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    start = 0
    for gap in pattern.finditer(text):
        if gap.start() > start:
            yield start, gap.start()
        start = gap.end()
    if start < len(text):
        yield start, len(text)


def scan_licenses(docs: DataFrame, templates: LicenseTemplates | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every whole text.

    Returns the id column and ``matches``, an array of (license, start, end,
    dice) with places in code points and exclusive ends, ordered by place; one
    row for each input row. A null or empty text has none. Other columns are not
    read.
    """
    own = docs.selectExpr(f"`{id_column}` AS id", f"CAST(`{text_column}` AS STRING) AS text")
    kind = own.schema["id"].dataType.simpleString()
    templates = templates or LicenseTemplates()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = [[dict(zip(("license", "start", "end", "dice"), x)) for x in templates.scan(text)] for text in strings(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(_MATCH))], ["id", "matches"])

    return own.mapInArrow(scan, f"id {kind}, matches array<struct<license:string,start:int,end:int,dice:double>>").withColumnRenamed("id", id_column)
