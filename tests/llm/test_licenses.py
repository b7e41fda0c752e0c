"""Licence scan against a plain search for phrases and pieces."""

import random
import re

from apmlake.llm.licenses import NOTICES, PHRASES, SuffixAutomaton, scan_licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_match_plain_search(spark):
    draw = random.Random(1)
    parts = "under the mit License. apache version 2 cc BY nc other".split()
    docs = [(i, " ".join(draw.choice(parts) for _ in range(200))) for i in range(30)]
    docs += [(90, None), (91, ""), (92, "CC-BY-NC"), (93, "Under the MIT License. " * 500), (94, docs[0][1]), (95, "cc by"), (96, "nc")]
    found = {x.doc_id: x for x in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for doc, text in docs:
        own = words(text)
        places = [(label, i) for phrase, label in PHRASES.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()]
        assert sorted(map(tuple, found[doc].phrases)) == sorted(places)
        assert found[doc].n_words == len(own)


def test_phrase_inside_a_notice_counts(spark):
    docs = spark.createDataFrame([(1, "it is provided under the mit license as is")], "doc_id long, text string")
    found = scan_licenses(docs, notices={"long": "is provided under the MIT License as is"}).first()
    assert [tuple(x) for x in found.phrases] == [("mit", 3)] and found.notices[0].cover == 1


def test_notices_with_gaps(spark):
    mit = NOTICES["mit"].split()
    docs = [(1, "x y " + " ".join(mit[:12] + ["really"] + mit[12:]) + " z"), (2, " ".join(mit[:6])),
            (3, NOTICES["bsd"]), (4, "the of and in the of this"), (5, NOTICES["gpl-3"] * 2)]
    found = {x.doc_id: x.notices for x in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [(n.label, n.first, n.last) for n in found[1]] == [("mit", 2, 3 + len(mit))]
    assert [n.label for n in found[3]] == ["bsd"] and found[3][0].cover == 1
    assert not found[2] and not found[4] and found[5][0].label == "gpl-3"


def test_related_licences_stay_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["cc-by-sa"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["cc-by-nc"],
        "licensed under the GNU General Public License, version 2": ["gpl-2"],
        "licensed under the GNU Lesser General Public License, version 3": ["lgpl-3"],
        "licensed under the GNU General Public License, version 1": [],
        gnu.format("General Public License", 2): ["gpl-2"], gnu.format("Affero General Public License", 3): ["agpl-3"],
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
        "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY": ["mit"],
        "subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2"],
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[n.label for n in x.notices] for x in sorted(found, key=lambda x: x.doc_id)] == list(texts.values())


def test_automaton_gives_longest_pieces():
    draw = random.Random(2)
    for _ in range(60):
        sequences = [[draw.randint(1, 3) for _ in range(draw.randint(1, 8))] for _ in range(3)]
        pieces = {tuple(x[i:j]): 1 for x in sequences for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        text = [draw.randint(1, 4) for _ in range(20)]
        automaton = SuffixAutomaton(sequences)
        for place, length, state in automaton.pieces(text):
            longest = max((n for n in range(1, place + 1) if tuple(text[place - n:place]) in pieces), default=0)
            assert length == longest
            if length:
                piece = text[place - length:place]
                ends = {(k, j) for k, x in enumerate(sequences) for j in range(length, len(x) + 1) if x[j - length:j] == piece}
                assert set(automaton.states[state].ends) == ends
                assert len(automaton.states[state].ends) == len(ends)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string, notices int")).count() == 0
