"""Licence detection by template markup.

Standard licence texts are published as templates: some regions may be left out, others may
be replaced (names, years, places), and the rest is mandatory wording. A template is compiled
into an automaton over words. A text matches when the mandatory words follow each other
exactly, with nothing but the marked regions between them.

Markup: ``<<optional>> ... <<end>>`` for a region that may be missing, ``<<replace:N>>`` for up
to N words of any kind. Words are compared in lower case and without punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.llm.words import words_of

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Published licence texts and notices, with their optional and replaceable regions.
TEMPLATES = {
    "apache-notice": """<<optional>>Licensed under the<<end>> Apache License <<optional>>,<<end>> Version 2.0""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: <<optional>>1.<<end>> Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        <<optional>>2.<<end>> Redistributions in binary form must reproduce the above copyright notice, this list
        of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. <<optional>><<optional>>3.<<end>> Neither the name of <<replace:12>> nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.<<end>>
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT <<replace:2>> OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
        INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
        SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
        THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
        ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "cc": """Licensed under <<optional>>a<<end>> <<optional>>the<<end>> CC BY<<optional>>-NC<<end>>
        <<optional>>-SA<<end>><<optional>>-ND<<end>> <<replace:1>>.0""",
    "gpl-notice": """licensed under the <<optional>>terms of the<<end>> <<optional>>GNU<<end>> General Public License
        <<optional>>as published by the Free Software Foundation<<end>> <<optional>>either<<end>> version <<replace:1>>""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
        AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files <<optional>>(the "Software")<<end>>, to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice
        <<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
        THE SOFTWARE.""",
    "mit-notice": """<<optional>>Released<<end>> <<optional>>Licensed<<end>> under the MIT License""",
}

_MARKUP = re.compile(r"<<(optional|end|replace:\d+)>>")


class Template:
    """A word automaton; each state is a place in the template.

    ``steps[i]`` is a mandatory word, or None for one replaceable word; ``skips[i]`` lists the
    places that are reachable from place i without reading a word.
    """

    def __init__(self, markup: str):
        self.steps: list[bytes | None] = []
        jumps: list[tuple[int, int]] = []
        opened: list[int] = []
        parts = _MARKUP.split(markup)
        for k, part in enumerate(parts):
            if k % 2 == 0:
                self.steps += words_of(part)
            elif part == "optional":
                opened.append(len(self.steps))
            elif part == "end":
                jumps.append((opened.pop(), len(self.steps)))
            else:
                first, n = len(self.steps), int(part.partition(":")[2])
                self.steps += [None] * n
                jumps += [(first + i, first + n) for i in range(n)]
        if opened:
            raise ValueError("an optional region has no end")
        self.skips = [self._reach(i, jumps) for i in range(len(self.steps) + 1)]
        starts = {self.steps[i] for i in self.skips[0] if i < len(self.steps)}
        if None in starts or len(self.steps) in self.skips[0]:
            raise ValueError("a template must begin with mandatory or optional wording and have mandatory words")
        self.first_words: set[bytes] = starts
        # The longest run of words that every match holds, for a quick search of the whole text.
        inside = {i for a, b in jumps for i in range(a, b)}
        runs, run = [], []
        for i, word in enumerate([*self.steps, None]):
            if word is None or i in inside or i in {b for _, b in jumps}:
                runs.append(run)
                run = []
            if word is not None and i not in inside:
                run.append(word)
        self.anchor = b" " + b" ".join(max([*runs, run], key=len)) + b" "

    @staticmethod
    def _reach(place: int, jumps: list[tuple[int, int]]) -> set[int]:
        found, left = {place}, [place]
        while left:
            at = left.pop()
            for a, b in jumps:
                if a == at and b not in found:
                    found.add(b)
                    left.append(b)
        return found

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest match that begins at ``start``, or None."""
        places, best, done = self.skips[0], None, len(self.steps)
        for at in range(start, len(words) + 1):
            if done in places:
                best = at
            if at == len(words):
                break
            after: set[int] = set()
            for i in places:
                if i < done and (self.steps[i] is None or self.steps[i] == words[at]):
                    after |= self.skips[i + 1]
            if not after:
                break
            places = after
        return best

    def matches(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Non-overlapping matches (first word, end), leftmost first."""
        found, free = [], 0
        for i, word in enumerate(words):
            if i >= free and word in self.first_words and (end := self.match(words, i)):
                found.append((i, end))
                free = end
        return found


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Each place where the phrase's words stand one after the other."""
    found, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if words[at:at + len(phrase)] == phrase:
            found.append(at)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Per row: doc_id, n_words, ``phrases`` and ``templates`` found, each as label, first word and end.

    ``coverage`` is the share of the text's words that lie in template matches: 1 for a plain
    licence text, near 0 for a page with a licence line. A null or empty text has no words and
    no findings. Repeated rows give repeated results.
    """
    schema = ("doc_id {}, n_words long, phrases array<struct<label:string,first:long,end:long>>, "
              "templates array<struct<label:string,first:long,end:long>>, coverage double")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = schema.format(rows.schema["doc_id"].dataType.simpleString())
    spans = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(label, words_of(p), b" " + b" ".join(words_of(p)) + b" ") for p, label in phrases.items()]
        compiled = [(label, Template(markup)) for label, markup in templates.items()]
        for part, texts in text_slices(batches):
            counts, named, matched, coverage = [], [], [], []
            for value in texts:
                words = words_of(value)
                flat = b" " + b" ".join(words) + b" "
                counts.append(len(words))
                named.append([(label, i, i + len(p)) for label, p, key in known if key in flat for i in phrase_places(words, p)])
                matched.append([(label, a, b) for label, t in compiled if t.anchor in flat for a, b in t.matches(words)])
                inside = np.zeros(len(words), bool)
                for _, a, b in matched[-1]:
                    inside[a:b] = True
                coverage.append(float(inside.mean()) if words else 0.0)
            struct = lambda found: [[{"label": x, "first": a, "end": b} for x, a, b in row] for row in found]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(struct(named), spans),
                 pa.array(struct(matched), spans), pa.array(coverage, pa.float64())],
                ["doc_id", "n_words", "phrases", "templates", "coverage"])

    return rows.mapInArrow(scan, schema)
