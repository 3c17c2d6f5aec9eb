"""Licence detection with a generalised suffix automaton of licence texts.

The automaton holds every run of words of all templates.  Streaming a text's
words through it gives, at each word, the longest run ending there that some
template has (its matching statistics).  Long matches in the templates' order
are chained into the parts of a template that the text covers.  Licences share
much of their wording: a word counts less, the more licences use it, and of the templates
found in one place only that with the most words stays.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiez.session import ship_package

# Phrases whose every occurrence counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Terms that Creative Commons licences combine.
TERMS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
         "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}

# Licences of the GNU project differ in their name only.
GNU = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License", "agpl": "GNU Affero General Public License"}

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
    HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
    in all copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""

# Notices by which works name their licence, and the text of short licences.
NOTICES = {
    **{label: [f"This work is licensed under the {name}, version 3.", f"Licensed under the {name}.",
               f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
               published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
               This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
               warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""]
       for label, name in GNU.items()},
    **{f"cc-{term}": [f"Licensed under CC {term} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]
       for term, name in TERMS.items()},
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "mpl": ["Licensed under the Mozilla Public License, Version 2.0.",
            """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
            distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "mit": ["Released under the MIT License.", MIT, f"{MIT} {AS_IS}"],
    "bsd": [BSD],
    "isc": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
            provided that the above copyright notice and this permission notice appear in all copies."""],
    "all-rights-reserved": ["All rights reserved."],
}

LONG_MATCH = 3  # words from which on a match takes part in a chain
GAP = 8  # most words between two matches of a chain
COVERED = 0.7  # share of a template, by the weight of its words, from which on its label is given
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def text_words(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.encode().translate(WORD_BYTES).split()


class LicenseAutomaton:
    """Suffix automaton over the words of all phrases and notices.

    Each state stands for runs of words with the same places.  ``places`` has, by
    template, one place where the state's runs end there.
    """

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES):
        self.go: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        self.templates = [(label, text_words(t), False) for t, label in phrases.items()]
        self.templates += [(label, text_words(t), True) for label, texts in notices.items() for t in texts]
        users = defaultdict(set)
        for label, words, _ in self.templates:
            for w in words:
                users[w].add(label)
        # Weight of each template's words up to any place in it.
        self.weight = [[0.0, *accumulate(1 / len(users[w]) for w in words)] for _, words, _ in self.templates]
        ends = []
        for k, (_, words, _) in enumerate(self.templates):
            state = 0
            for i, w in enumerate(words):
                state = self._extend(state, w)
                self.places[state].setdefault(k, i)
            ends.append(state)
        for state in sorted(range(1, len(self.go)), key=lambda s: -self.size[s]):
            for k, i in self.places[state].items():
                self.places[self.link[state]].setdefault(k, i)
        self.places[0] = {}
        # Phrases that end wherever a state's longest run ends.
        own = defaultdict(list)
        for k in range(len(phrases)):
            own[ends[k]].append(k)
        self.phrases: list[tuple[int, ...]] = [()] * len(self.go)
        for state in sorted(range(1, len(self.go)), key=lambda s: self.size[s]):
            self.phrases[state] = (*self.phrases[self.link[state]], *own[state])

    def _state(self, size: int, go: dict[bytes, int], link: int) -> int:
        self.go.append(go)
        self.size.append(size)
        self.link.append(link)
        self.places.append({})
        return len(self.go) - 1

    def _split(self, at: int, word: bytes) -> int:
        """The state that ``at`` reaches by ``word``, alone with the runs through ``at``."""
        there = self.go[at][word]
        if self.size[there] == self.size[at] + 1:
            return there
        short = self._state(self.size[at] + 1, dict(self.go[there]), self.link[there])
        self.places[short] = dict(self.places[there])
        self.link[there] = short
        while at >= 0 and self.go[at].get(word) == there:
            self.go[at][word] = short
            at = self.link[at]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.go[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.go[last]:
            self.go[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Places of phrases as ``(start, template)``, and matches that can't be made
        longer to the right as ``(end, words, state)``."""
        go, link, size, phrases = self.go, self.link, self.size, self.phrases
        found, matches = [], []
        state = length = 0
        for i, w in enumerate(words):
            onward = go[state].get(w)
            if onward is None:
                if not state:
                    continue
                if length >= LONG_MATCH:
                    matches.append((i, length, state))
                while state and w not in go[state]:
                    state = link[state]
                length = size[state]
                onward = go[state].get(w)
                if onward is None:
                    length = 0
                    continue
            state = onward
            length += 1
            for k in phrases[state]:
                n = len(self.templates[k][1])
                if n <= length:
                    found.append((i + 1 - n, k))
        if length >= LONG_MATCH:
            matches.append((len(words), length, state))
        return found, matches

    def chains(self, matches: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, float]]:
        """Chains of matches as ``(template, start, end, words, share of the template)``.

        A chain goes on while matches follow each other closely, in the text and in
        the template.
        """
        going: dict[int, tuple[int, int, int, int, float]] = {}  # template: start, end, end in the template, words, weight
        for end, length, state in matches:
            for k, place in self.places[state].items():
                start, at, stop, n, weight = going.get(k, (0, -GAP - 1, 0, 0, 0.0))
                if end - length - at > GAP or place + 1 <= stop:
                    if n:
                        yield k, start, at, n, weight / self.weight[k][-1]
                    start, stop, n, weight = end - length, 0, 0, 0.0
                new = min(length, place + 1 - stop)
                going[k] = start, end, place + 1, n + new, weight + self.weight[k][place + 1] - self.weight[k][place + 1 - new]
        for k, (start, at, _, n, weight) in going.items():
            yield k, start, at, n, weight / self.weight[k][-1]


def notice_spans(chains: list[tuple[int, int, int, int, float]]) -> list[tuple[int, int, int, float]]:
    """``(start, end, template, share)`` of templates that are mostly covered, in the
    text's order; where several overlap, that with the most words stays."""
    spans: list[tuple[int, int, int, float]] = []
    for k, start, end, _, share in sorted((c for c in chains if c[4] >= COVERED), key=lambda c: (-c[3], -c[4], c[0], c[1])):
        at = bisect(spans, (start,))
        if (not at or spans[at - 1][1] <= start) and (at == len(spans) or end <= spans[at][0]):
            spans.insert(at, (start, end, k, share))
    return spans


def scan_text(automaton: LicenseAutomaton, text: str) -> tuple:
    words = text_words(text)
    found, matches = automaton.scan(words)
    chains = list(automaton.chains(matches))
    label = [t[0] for t in automaton.templates]
    spans = notice_spans([c for c in chains if automaton.templates[c[0]][2]])
    base = {label[k] for _, k in found}
    starts = [s for s, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {label[k] for _, _, k, _ in spans})), 1.0 if found else min(1.0, max((c[4] for c in chains), default=0.0)),
            [{"label": label[k], "first_word": a, "last_word": b - 1, "share": min(1.0, share)} for a, b, k, share in spans])


SCAN_COLUMNS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
                "base_labels": "string", "labels": "string", "score": "double",
                "spans": "array<struct<label string, first_word long, last_word long, share double>>"}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Add what each text says about its licence; a null text is empty.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word`` are
    their smallest and largest start (null without any) and ``base_labels`` their
    labels.  ``labels`` also has those of notices that the text mostly covers, ``spans`` tells
    where these stand, and ``score`` is the largest share covered of any phrase or notice.
    Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    fields = ", ".join(f"{k} {v}" for k, v in SCAN_COLUMNS.items())

    @F.pandas_udf(f"struct<{fields}>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = LicenseAutomaton(phrases, notices)
        for batch in batches:
            rows = pd.DataFrame([scan_text(automaton, t or "") for t in batch], columns=list(SCAN_COLUMNS))
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return (docs.withColumn("_scan", scan(F.col("text").cast("string")))
            .withColumns({c: F.col(f"_scan.{c}") for c in SCAN_COLUMNS}).drop("_scan"))
