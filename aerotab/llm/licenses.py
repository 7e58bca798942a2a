"""License scans: an exact set-similarity join of text blocks with notice templates.

Notices are cut into passages, each a template, so that any part of a notice is found.
A block is a run of words at most one and a half times as long as a template.  It
matches when it holds at least a given share of the template's distinct words.
With the template's words ordered from rare to frequent over the whole corpus,
a matching block must hold one of the first few; only the surroundings of such a
word are looked at, and only if enough places of template words lie there.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.llm.text import as_bytes, slices, table

# Phrases that settle a label on their own.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of common license notices.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that",
    "gpl": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
}

# What follows the opening words in each notice.
REMAINDERS = {
    "mit": "and associated documentation files the software to deal in the software without restriction including without "
           "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and "
           "to permit persons to whom the software is furnished to do so subject to the following conditions the above copyright "
           "notice and this permission notice shall be included in all copies or substantial portions of the software the "
           "software is provided as is without warranty of any kind express or implied including but not limited to the "
           "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or "
           "copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
           "otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "apache-2": "with the license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required "
                "by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
                "without warranties or conditions of any kind either express or implied see the license for the specific language "
                "governing permissions and limitations under the license",
    "bsd": "the following conditions are met redistributions of source code must retain the above copyright notice this list of "
           "conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice this "
           "list of conditions and the following disclaimer in the documentation and or other materials provided with the "
           "distribution this software is provided by the copyright holders and contributors as is and any express or implied "
           "warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose "
           "are disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect incidental "
           "special exemplary or consequential damages including but not limited to procurement of substitute goods or services "
           "loss of use data or profits or business interruption however caused and on any theory of liability whether in contract "
           "strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if "
           "advised of the possibility of such damage",
    "gpl": "as published by the free software foundation either version 3 of the license or at your option any later version this "
           "program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
           "merchantability or fitness for a particular purpose see the gnu general public license for more details you should have "
           "received a copy of the gnu general public license along with this program",
    "mpl-2": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "cc-by": "to view a copy of this license visit http creativecommons org licenses by 4 0",
}
PASSAGE_WORDS = 16


def passages(text: str, words: int = PASSAGE_WORDS) -> list[str]:
    """``text`` in consecutive parts of about equal length, none shorter than ``words`` unless the text is."""
    each = text.split()
    parts = max(1, len(each) // words)
    return [" ".join(each[n * len(each) // parts:(n + 1) * len(each) // parts]) for n in range(parts)]


NOTICES = {label: [text, *passages(REMAINDERS[label])] for label, text in TEMPLATES.items()}

CONTAINMENT = 0.8
STRETCH = 1.5

# Maps A-Z to a-z and every ASCII character that is no letter or digit to a space.
PLAIN = bytes(
    ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)
) + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and anything beyond ASCII."""
    return text.translate(PLAIN).split()


def template_word_counts(docs: DataFrame, templates: Mapping[str, Sequence[str]], text_col: str = "text") -> dict[bytes, int]:
    """How often each template word occurs in all of ``docs``; one number per template word."""
    wanted = {word for parts in templates.values() for text in parts for word in text.encode().split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in slices(batches):
            for text in as_bytes(batch[text_col]):
                total.update(filter(wanted.__contains__, words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in total], pa.string()),
                                          "n": pa.array(total.values(), pa.int64())})

    counts = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {row["word"].encode(): row["n"] for row in counts.collect()}
    return {word: found.get(word, 0) for word in wanted}


class Template:
    """A notice's distinct words, those a matching block cannot do without, and its block length."""

    def __init__(self, text: str, counts: Mapping[bytes, int], containment: float):
        words = text.encode().split()
        self.words = set(words)
        self.needed = math.ceil(containment * len(self.words) - 1e-9)
        rare_first = sorted(self.words, key=lambda w: (counts[w], w))
        self.prefix = set(rare_first[: len(self.words) - self.needed + 1])
        self.block = math.ceil(STRETCH * len(words))

    def near_rare_words(self, places: list[tuple[int, bytes]]) -> Iterator[list[tuple[int, bytes]]]:
        """Stretches of ``places`` that may hold a match: those around a needed word with enough other places."""
        own = [place for place in places if place[1] in self.words]
        positions = [position for position, _ in own]
        start = stop = 0
        for position, word in own:
            if word not in self.prefix:
                continue
            low, high = bisect_left(positions, position - self.block + 1), bisect_left(positions, position + self.block)
            if high - low < self.needed:
                continue
            if low >= stop:
                if stop > start:
                    yield own[start:stop]
                start = low
            stop = high
        if stop > start:
            yield own[start:stop]

    def best(self, places: list[tuple[int, bytes]], low: int, high: int, most: int) -> tuple[int, int, int]:
        """Distinct words, first and last place of the fullest block in places[low:high]; stops at one with ``most`` words."""
        inside: Counter = Counter()
        found, first = (0, low, low), low
        for n in range(low, high):
            position, word = places[n]
            inside[word] += 1
            while places[first][0] <= position - self.block or inside[places[first][1]] > 1:
                old = places[first][1]
                inside[old] -= 1
                if not inside[old]:
                    del inside[old]
                first += 1
            if len(inside) > found[0]:
                found = len(inside), first, n
                if found[0] == most:
                    break
        return found

    def blocks(self, places: list[tuple[int, bytes]]) -> list[tuple[int, int, float]]:
        """Start, end (exclusive) and containment of every matching block; the fullest first, then those beside it.

        ``places`` are the positions of template words in ascending order.
        """
        found = []
        for part in self.near_rare_words(places):
            open_parts = [(0, len(part), len(self.words))]
            while open_parts:
                low, high, most = open_parts.pop()
                if high - low < self.needed:
                    continue
                n, first, last = self.best(part, low, high, most)
                if n >= self.needed:
                    found.append((part[first][0], part[last][0] + 1, n / len(self.words)))
                    open_parts += [(low, first, n), (last + 1, high, n)]
        return sorted(found)


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """Start (in words, from 0) and label of every place where a phrase stands."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        sought = f" {phrase} ".encode()
        at = joined.find(sought)
        while at >= 0:
            found.append((joined.count(b" ", 0, at), label))
            at = joined.find(sought, at + 1)
    return found


def scan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Mapping[str, Sequence[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License labels of every row: id, n_words, n_base, first_word, last_word, base_labels, labels, score, blocks.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word``
    are their smallest and largest start and ``base_labels`` their labels.
    ``blocks`` lists every block that holds a passage of ``templates`` to at least
    ``containment``: label, start, stop (in words, exclusive) and containment.
    ``labels`` adds their labels; ``score`` is the largest containment, 1 with a phrase.
    Null and empty texts have no words, no labels and score 0; repeated rows are
    scanned alike, other columns ignored, and an empty table gives an empty result.
    """
    counts = template_word_counts(docs, templates, text_col)
    notices = [(label, Template(text, counts, containment)) for label, parts in templates.items() for text in parts]
    prefixes = set().union(*(t.prefix for _, t in notices))
    wanted = set(counts)
    anchors = {max(phrase.split(), key=len).encode() for phrase in phrases}

    block_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("containment", pa.float64())]))

    def label_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in as_bytes(batch[text_col]):
                words = words_of(text)
                places = [] if anchors.isdisjoint(words) else phrase_places(words, phrases)
                base = {label for _, label in places}
                blocks = []
                if not prefixes.isdisjoint(words):
                    hits = [(n, word) for n, word in enumerate(words) if word in wanted]
                    present = {word for _, word in hits}
                    for label, notice in notices:
                        if len(present & notice.words) < notice.needed or present.isdisjoint(notice.prefix):
                            continue
                        blocks += [(label, *block) for block in notice.blocks(hits)]
                labels = base.union(label for label, *_ in blocks)
                score = max((share for *_, share in blocks), default=0.0) if not base else 1.0
                blocks = [dict(zip(("label", "start", "stop", "containment"), b, strict=True)) for b in sorted(blocks, key=lambda b: b[1:3])]
                starts = [n for n, _ in places]
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(labels)), score, blocks))
            longs, strings = [pa.int64()] * 4, [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*longs, *strings, pa.float64(), block_type], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], *columns],
                [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    result = (f"`{id_col}` {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, blocks array<struct<label:string,start:bigint,stop:bigint,containment:double>>")
    return docs.select(id_col, text_col).mapInArrow(label_rows, result)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document and the blocks they come from."""
    return scan(table(spark, folder, "documents"))
