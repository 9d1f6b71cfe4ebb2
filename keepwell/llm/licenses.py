"""Find licence notices in texts, with the part of the notice that is there and where.

Templates are fingerprinted by winnowing: of the hashes of every few consecutive
word runs the smallest is kept.  The fingerprints form a small inverted index that
all tasks hold.  Where a text has a template's fingerprint, its words around that
place are aligned with the template inside a narrow band.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keepwell.llm import words as W

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction"""
_MIT_REST = """, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
{The above copyright notice and this permission notice shall be included in all} copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met"""
_BSD_TWO = """: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote products derived} from this software without specific prior written permission."""
_BSD_END = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu(name: str, version: str) -> list[str]:
    return [f"licensed under the {{{name}}}, {{version {version}}}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{{{name}}} as published by the Free Software Foundation, either {{version {version}}} of the License"]


def _commons(short: str, name: str) -> list[str]:
    return [f"Licensed under {{CC {short} 4.0}}", f"licensed under a Creative {{Commons {name} 4.0}} International License"]


#: Notices by the licence they stand for, as their licences word them.  Words in braces tell
#: a licence from its siblings: they have to be there, all of them and next to each other.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the {Apache License, Version 2.0}",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the {MIT License}", _MIT_GRANT, _MIT_GRANT + _MIT_REST],
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "BSD-3-Clause": [_BSD_GRANT, _BSD_GRANT + _BSD_TWO + _BSD_THIRD + _BSD_END],
    "BSD-2-Clause": [_BSD_GRANT + _BSD_TWO + _BSD_END],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}"],
    "CC-BY-4.0": _commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
RUN = 2           # words in a fingerprinted run
WINDOW = 3        # of so many consecutive runs one fingerprint is kept
BAND = 4          # words that an alignment may drift
COVERED = 0.8     # least part of a notice that counts as found
SHARED = 8        # a notice is aligned where one in so many of its fingerprints is in line


def _normal(data: np.ndarray) -> np.ndarray:
    """Same bytes with A-Z in lower case and other ASCII characters than letters and digits as blanks."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    plain = [b for b in range(128) if not chr(table[b]).isalnum()]
    table[plain] = 32
    return table[data]


def _runs(words: np.ndarray) -> np.ndarray:
    """Fingerprint of every run of ``RUN`` words."""
    out = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for k in range(RUN):
        out = W.mix(out * np.uint64(31) + words[k:k + len(out)])
    return out


def winnow(runs: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the kept fingerprints: the last smallest one of every ``window`` consecutive runs."""
    if len(runs) <= window:
        return np.array([len(runs) - 1 - int(np.argmin(runs[::-1]))]) if len(runs) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, window)
    return np.unique(np.arange(len(views)) + window - 1 - np.argmin(views[:, ::-1], axis=1))


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``template`` that ``text`` has in order when word i of it stands near word ``shift`` + i.

    Returns that number and the first and last matching word of the text.
    """
    width = 2 * band + 1
    best = [(0, -1, -1)] * width  # after the words so far, by how far the text has got: matches, negated start, end
    for i, word in enumerate(template):
        row = []
        for k in range(width):
            at = shift + i + k - band
            now = max(best[k + 1] if k + 1 < width else (0, -1, -1), row[k - 1] if k else (0, -1, -1), key=lambda x: x[:2])
            if 0 <= at < len(text) and text[at] == word:
                matches, start, _ = best[k]
                now = max(now, (matches + 1, start if matches else -at - 1, at), key=lambda x: x[:2])
            row.append(now)
        best = row
    matches, start, end = max(best, key=lambda x: x[:2])
    return matches, -start - 1, end


def _has_run(words: np.ndarray, run: np.ndarray) -> bool:
    """Whether ``run`` stands in ``words`` without a gap."""
    return len(words) >= len(run) and bool((np.lib.stride_tricks.sliding_window_view(words, len(run)) == run).all(1).any())


class Scanner:
    """The inverted index of template fingerprints."""

    def __init__(self, templates: dict[str, list[str]]):
        self.templates, entries = [], []
        for name, notices in templates.items():
            for notice in notices:
                words = W.word_hashes(*_texts([notice]))[0]
                telling = [W.word_hashes(*_texts([run]))[0] for run in re.findall(r"{(.*?)}", notice, re.DOTALL)]
                places = winnow(_runs(words))
                for place in places:
                    entries.append((int(_runs(words)[place]), len(self.templates), int(place)))
                self.templates.append((name, words, telling, max(1, len(places) // SHARED)))
        self.index: dict[int, list[tuple[int, int]]] = {}
        for key, template, place in entries:
            self.index.setdefault(key, []).append((template, place))
        self.keys = np.array(sorted(self.index), np.uint64)

    def scan(self, texts: pa.Array) -> list[tuple[int, str, float, int, int]]:
        """(text, licence, part covered, first and last byte) of every notice found; of overlapping ones of a text the longest match."""
        data, at = W.text_buffers(texts)
        data = _normal(data)
        starts, ends, first = W.word_spans(data, at)
        words, _ = W.word_hashes(data, at)
        runs = _runs(words)
        places = np.flatnonzero(np.isin(runs, self.keys)) if len(self.keys) else np.zeros(0, np.int64)
        shifts: dict[tuple[int, int], list[int]] = {}  # by text and template: where the template would begin
        for place in places.tolist():
            text = int(np.searchsorted(first, place, side="right")) - 1
            for template, offset in self.index[int(runs[place])]:
                shifts.setdefault((text, template), []).append(place - int(first[text]) - offset)
        found: dict[int, set] = {}
        for (text, template), begins in shifts.items():
            name, notice, telling, least = self.templates[template]
            if len(begins) < least:
                continue
            own, begins = words[first[text]:first[text + 1]], np.sort(begins)
            in_line = np.searchsorted(begins, begins + BAND, side="right") - np.searchsorted(begins, begins - BAND)
            for shift in np.unique(begins[in_line >= least]).tolist():
                matches, start, end = align(notice, own, shift)
                covered = matches / (len(notice) + end - start + 1 - matches)  # words in between count against it
                if covered >= COVERED and all(_has_run(own[start:end + 1], run) for run in telling):
                    found.setdefault(text, set()).add((matches, covered, name, start, end))
        out = []
        for text, hits in found.items():
            taken = []
            for matches, covered, name, start, end in sorted(hits, key=lambda h: (-h[0], -h[1], h[2:])):
                if all(end < s or start > e for s, e in taken):
                    taken.append((start, end))
                    word = int(first[text])
                    out.append((text, name, covered, int(starts[word + start] - at[text]), int(ends[word + end] - at[text])))
        return sorted(out, key=lambda x: (x[0], x[3]))


def _texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, at = W.text_buffers(pa.array(texts, pa.string()))
    return _normal(data), at


def scan_licenses(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Every licence notice in the texts of ``docs``: one row for each place where one stands.

    Returns ``doc_id``, ``license``, ``coverage`` (the notice's words that are there in
    order, as part of all its words and those that stand in between), ``start`` and ``end`` (bytes of the UTF-8 text) and ``matched``, the
    text between them.  Texts without a notice, null and empty ones have no row; a
    row that repeats has its notices again.
    """
    scanner = Scanner(TEMPLATES if templates is None else templates)
    names = ["doc_id", "license", "coverage", "start", "end", "matched"]

    def scan(batches):
        for batch in batches:
            for part in W.chunks(batch):
                texts = part.column("text")
                hits = scanner.scan(texts)
                ids = part.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
                matched = [texts[t].as_py().encode()[a:b].decode(errors="replace") for t, _, _, a, b in hits]
                columns = [pa.array([h[k] for h in hits], kind) for k, kind in
                           ((1, pa.string()), (2, pa.float64()), (3, pa.int64()), (4, pa.int64()))]
                yield pa.record_batch([ids, *columns, pa.array(matched, pa.string())], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` as doc_id", f"`{text_col}` as text")
    return rows.mapInArrow(scan, f"doc_id {kind}, license string, coverage double, start bigint, end bigint, matched string")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all texts of ``documents``."""
    return scan_licenses(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
