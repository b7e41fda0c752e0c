"""Packing: exact ids, gapless sequences, and as few of them as plain best-fit makes."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from apmlake.llm import packing
from apmlake.llm.packing import OpenBins, WordEncoder, best_fit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoders():
    with open(PATH, encoding="utf-8") as file:
        return WordEncoder(file.read()), Tokenizer.from_file(PATH)


def same_ids(encoders, text):
    own = np.frombuffer(encoders[0].encode(text), "<u4").tolist()
    assert own == encoders[1].encode(text, add_special_tokens=False).ids, text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from("aeéÜß'sdtIL \n\t 09.,!<|ſİıΣσ́ ×")), max_size=40))
def test_word_ids_equal_the_tokenizers(encoders, text):
    same_ids(encoders, text)


def test_word_ids_of_odd_texts(encoders):
    for text in ["I'LL it's 'S", "<|endoftext|> a<|endoftext|>b", "e ́ é", "ΣΑΣ ŉ ŀ", "a\x1cb\x85c d", "x" * 3000, "don't,can't!'re"]:
        same_ids(encoders, text)


def plain_best_fit(lengths, size):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits)[1]] -= n
        else:
            rooms.append(size - n)
    return len(rooms)


def test_as_few_bins_as_plain_best_fit():
    draw = random.Random(5)
    for _ in range(80):
        size = draw.choice([7, 16, 50])
        lengths = [draw.randint(1, size) for _ in range(draw.randint(1, 120))]
        counts, filled = Counter(lengths), defaultdict(list)
        runs = best_fit(counts, size)
        for (length, rank, first, offset), after in zip(runs, [*runs[1:], (0, 0, 0, 0)]):
            end = after[1] if after[0] == length else counts[length]
            for i in range(end - rank):
                filled[first + i].append((offset, length))
        for parts in filled.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= size
        assert sum(map(len, filled.values())) == len(lengths)
        assert len(filled) == plain_best_fit(lengths, size)


def test_tightest_open_bin():
    bins = OpenBins(10)
    assert bins.tightest(1) is None
    bins.add(4, 0, 1)
    bins.add(9, 1, 2)
    assert [bins.tightest(n) for n in (1, 4, 5, 9, 10)] == [4, 4, 9, 9, None]
    assert bins.take(4) == (0, 1) and bins.tightest(1) == 9


def test_round_trip(spark, encoders, monkeypatch):
    monkeypatch.setattr(packing, "RANK_GROUP", 7)
    draw = random.Random(6)
    docs = [(i, " ".join(draw.choice(["the", "Déjà", "vu?", "42", "zq"]) for _ in range(draw.randint(0, 60)))) for i in range(80)]
    docs += [(90, None), (91, ""), (92, docs[0][1]), (93, "word " * 500), (93, "word " * 500)]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("length", packing.F.lit("x")), size=32).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for x in rows:
        pieces[x.doc_id].append((x.piece, x.start, x.length, x.ids_crc32))
        bins[x.sequence_id].append((x.offset, x.length))
    for doc, text in docs:
        ids = encoders[1].encode(text or "", add_special_tokens=False).ids + [0]
        own = [ids[i:i + 32] for i in range(0, len(ids), 32)]
        expected = [(k, 32 * k, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in enumerate(own)]
        assert sorted(pieces[doc]) == sorted(expected * (2 if doc == 93 else 1))
    for parts in bins.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 32
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
