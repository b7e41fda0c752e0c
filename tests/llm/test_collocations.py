"""Phrases against plain counting, with parts of any size."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from apmlake.llm import collocations as co


def plain(rows, min_count, top):
    """All counts in dictionaries."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        longest = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longest[p[i:i + k]] = max(longest[p[i:i + k]], a)
        found = []
        for p, a in phrases.items():
            if 100 * longest[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_rows(n=400):
    """Made-up texts over few words, with odd separators, repeated rows and hot phrases."""
    draw = random.Random(5)
    words = ["the", "New", "york", "City", "été", "a", "b.c", "x'y", "of", "hall"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ? ", "\r\n", " "]
    text = lambda: "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60))) + draw.choice(["", " in New York City hall"])
    rows = [(draw.choice(["en", "en", "en", "fr", None]), text()) for _ in range(n)]
    return rows + rows[:40] + [("en", None), ("en", ""), ("und", "the end the end"), ("de", "kurz")]


@pytest.mark.parametrize("part_suffixes, filter_bits, top", [(4_000_000, 26, 2000), (40, 8, 25)])
def test_phrases_match_plain_counts(spark, monkeypatch, part_suffixes, filter_bits, top):
    monkeypatch.setattr(co, "PART_SUFFIXES", part_suffixes)
    monkeypatch.setattr(co, "FILTER_BITS", filter_bits)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "lang string, text string, word string, n int").repartition(5)
    found = sorted(tuple(r) for r in co.mine_collocations(docs, min_count=5, top=top).collect())
    assert found == plain(rows, 5, top) and len(found) > 40


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 9 * 10**15 + 7
    counts = spark.createDataFrame([([1], big), ([2], big + 4), ([1, 2], big - 5)], "words array<long>, n long")
    row = co.score_phrases(counts).first()
    assert row["score"] == 2_000_000 * (big - 5) // (2 * big + 4)


def test_no_texts_no_phrases(spark):
    docs = spark.createDataFrame([("en", None), (None, "")], "lang string, text string")
    assert co.mine_collocations(docs).count() == 0
    assert co.mine_collocations(docs.limit(0)).count() == 0
