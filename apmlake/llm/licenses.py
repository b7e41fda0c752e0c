"""Licence scan: find licence notices, whole or in part, in any text.

A generalised suffix automaton of all notice words reads each document once and
gives, at every word, the longest piece of any notice that ends there. Long
pieces that follow each other are chained into the part of a notice they cover.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.llm.common import (ALPHANUMERIC, LOWER, find_words, hash_text_words, hash_words, map_batches,
                                number_words, read_table, text_slices)

# Short phrases that name a licence wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening sentences of the licences' own notices. Words in braces tell a licence from its
# relatives: a notice is only found where each such group stands unbroken.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the Software), to deal in the Software without restriction",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "cc-by-nc": "This work is licensed under a Creative Commons {Attribution-NonCommercial 4.0} International License",
    "gpl-3": "licensed under the {GNU General Public License, version 3}",
}
GNU = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License", "agpl": "GNU Affero General Public License"}
GNU_VERSIONS = [("gpl", "2"), ("gpl", "3"), ("lgpl", "2.1"), ("lgpl", "3"), ("agpl", "3")]
CREATIVE_COMMONS = {
    "cc-by": "Attribution", "cc-by-sa": "Attribution-ShareAlike", "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial", "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Further notices and paragraphs, each found on its own.
MORE_NOTICES = [
    *((f"{name}-{version}", f"licensed under the {{{GNU[name]}, version {version}}}") for name, version in GNU_VERSIONS if (name, version) != ("gpl", "3")),
    *((f"{name}-{version}", f"you can redistribute it and/or modify it under the terms of the {{{GNU[name]}}} as published by "
       f"the Free Software Foundation, either {{version {version} of the License}}, or (at your option) any later version")
      for name, version in GNU_VERSIONS),
    *((label, f"This work is licensed under a Creative Commons {{{name} {version}}} {area} License")
      for label, name in CREATIVE_COMMONS.items() for version, area in (("4.0", "International"), ("3.0", "Unported"))
      if (label, version) != ("cc-by-nc", "4.0")),
    ("mit", "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("mit", "The software is provided as is, {without warranty of any kind}, express or implied, including but not limited to the "
            "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or "
            "copyright holders be liable for any claim, damages or other liability"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", "The software is provided as is and the author {disclaims all warranties with regard to this software} including all "
            "implied warranties of merchantability and fitness"),
    ("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                 "on an as is basis, without warranties or conditions of any kind, either express or implied"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd", "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, "
            "but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("mpl-2", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}"),
    ("mpl-2", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
]
# A piece of a notice counts from so many words, pieces join over so wide a gap,
# and a notice is found when so much of it is covered.
MIN_WORDS = 3
MAX_GAP = 8
MIN_COVER = 0.6

SCANNED = ("doc_id long, n_words long, phrases array<struct<label:string,first:long>>, "
           "notices array<struct<label:string,first:long,last:long,cover:double>>")


@dataclass
class State:
    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)  # (sequence, end position)
    closes: list[int] = field(default_factory=list)  # sequences that are a suffix of the state's longest piece


class SuffixAutomaton:
    """Every consecutive piece of several word sequences, in one automaton."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [State()]
        for which, words in enumerate(sequences):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.states[last].ends.append((which, end))
            self.states[last].closes.append(which)
        # A piece ends wherever any longer piece that it closes ends, and closes what its own suffixes close.
        by_length = sorted(self.states[1:], key=lambda x: x.length)
        for state in reversed(by_length):
            if state.link > 0:
                self.states[state.link].ends.extend(state.ends)
        for state in by_length:
            state.closes = state.closes + self.states[state.link].closes

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            target = states[last].next[word]
            if states[target].length == states[last].length + 1:
                return target
            return self._split(last, word, target)
        states.append(State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            target = states[at].next[word]
            exact = states[target].length == states[at].length + 1
            states[new].link = target if exact else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter pieces of ``target`` a state of their own."""
        states = self.states
        states.append(State(states[at].length + 1, states[target].link, dict(states[target].next)))
        copy = len(states) - 1
        states[target].link = copy
        while at >= 0 and states[at].next.get(word) == target:
            states[at].next[word] = copy
            at = states[at].link
        return copy

    def pieces(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end place, length, state) of the longest known piece ending at each word."""
        state = length = 0
        for place, word in enumerate(words, 1):
            while state and word not in self.states[state].next:
                state = self.states[state].link
                length = self.states[state].length
            if word in self.states[state].next:
                state = self.states[state].next[word]
                length += 1
            else:
                length = 0
            yield place, length, state


class Scanner:
    """Phrases and notices as word numbers, and the automaton over them."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        texts = [*phrases, *(text for _, text in notices)]
        hashed = [hash_text_words(text, ALPHANUMERIC) for text in texts]
        self.vocabulary = np.unique(np.concatenate(hashed))
        self.sequences = [number_words(self.vocabulary, x).tolist() for x in hashed]
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        n_words = lambda text: len(hash_text_words(text, ALPHANUMERIC))
        # The word groups that must stand in the text, as places in the notice.
        self.needed = [{(n_words(text[:x.start()]), n_words(text[:x.end()])) for x in re.finditer(r"\{[^{}]*\}", text)} for text in texts]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(self.sequences)
        self.shortest = min(MIN_WORDS, *map(len, self.sequences))

    def scan(self, words: list[int], first: int) -> tuple[list[dict], list[tuple[int, int, int, int]]]:
        """Phrase places and long notice pieces in one stretch that starts at word ``first``."""
        phrases, pieces, before = [], [], (0, 0, 0)
        states = self.automaton.states
        for place, length, state in [*self.automaton.pieces(words), (len(words) + 1, 0, 0)]:
            for which in states[state].closes if length else ():
                size = len(self.sequences[which])
                if which < self.n_phrases and size <= length:
                    phrases.append({"label": self.labels[which], "first": first + place - size})
            # A piece is as long as it gets when the next word doesn't lengthen it.
            if before[1] >= MIN_WORDS and length <= before[1]:
                for which, end in states[before[2]].ends:
                    if which >= self.n_phrases:
                        pieces.append((which, first + before[0] - before[1], end - before[1], before[1]))
            before = place, length, state
        return phrases, pieces

    def chained(self, pieces: list[tuple[int, int, int, int]]) -> list[dict]:
        """Join pieces of a notice that follow each other in text and notice; the best covered wins a place."""
        found, chain = [], {}
        for which, start, inside, length in sorted(pieces, key=lambda x: (x[1], -x[3])):
            old = chain.get(which)
            if old and start < old[1]:
                continue  # within what is already covered
            has = {x for x in self.needed[which] if inside <= x[0] and x[1] <= inside + length}
            if old and start - old[1] <= MAX_GAP and inside >= old[2]:
                chain[which] = (old[0], start + length, inside + length, old[3] + length, old[4] | has)
            else:
                found += [(which, old)] if old else []
                chain[which] = (start, start + length, inside + length, length, has)
        found += chain.items()
        notices = [{"label": self.labels[which], "first": x[0], "last": x[1], "cover": cover} for which, x in found
                   if (cover := min(1.0, x[3] / len(self.sequences[which]))) >= MIN_COVER and x[4] == self.needed[which]]
        kept, firsts = [], []
        for notice in sorted(notices, key=lambda x: (-x["cover"], x["first"] - x["last"], x["first"])):
            at = bisect(firsts, notice["first"])
            if (not at or kept[at - 1]["last"] <= notice["first"]) and (at == len(kept) or notice["last"] <= firsts[at]):
                kept.insert(at, notice)
                firsts.insert(at, notice["first"])
        return kept


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Licence phrases and notices in every document: doc_id, n_words, phrases, notices.

    Words count from 0 and ends are exclusive. Null and empty texts have no words;
    repeated rows give repeated results. Only ``doc_id`` and ``text`` are read.
    """
    scanner = Scanner(phrases or PHRASES, list(notices.items()) if notices else [*NOTICES.items(), *MORE_NOTICES])

    def scan(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                data = LOWER[data]
                starts, ends, first_words = find_words(data, offsets, ALPHANUMERIC)
                numbers = number_words(scanner.vocabulary, hash_words(data, starts, ends))
                owner = np.repeat(np.arange(end - row), np.diff(first_words)) + 1
                change = np.flatnonzero(np.diff(np.where(numbers > 0, owner, 0), prepend=0, append=0))
                long = np.diff(change) >= scanner.shortest
                phrases, pieces = [[] for _ in range(end - row)], [[] for _ in range(end - row)]
                for a, b in zip(change[:-1][long].tolist(), change[1:][long].tolist()):
                    if numbers[a]:
                        doc = owner[a] - 1
                        more = scanner.scan(numbers[a:b].tolist(), a - int(first_words[doc]))
                        phrases[doc] += more[0]
                        pieces[doc] += more[1]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, end - row), pa.array(np.diff(first_words), pa.int64()),
                    pa.array(phrases, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
                    pa.array(map(scanner.chained, pieces), pa.list_(pa.struct(
                        [("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("cover", pa.float64())]))),
                ], ["doc_id", "n_words", "phrases", "notices"])

    return map_batches(docs.select("doc_id", "text"), scan, SCANNED)


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document names or quotes, and where."""
    found = scan_licenses(read_table(spark, root, "documents"))
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, quoted = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        text(base).alias("base_labels"), text(F.concat(base, quoted)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.cover"), F.lit(0.0))).alias("score"),
        "notices")
