"""Token ids against an independent encoder, and texts from ids that arrive bit by bit."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from apmlake.llm import byte_bpe as bpe

# A small made-up vocabulary: 256 bytes, then merges whose order matters.
SMALL = {bytes([i]): i for i in range(256)}
for token in (b"th", b"he", b"the", b" t", b" the", b"aa", b"aaa", b"in", b"ing", b"thin", b"\xc3\xa9", b"  "):
    SMALL[token] = len(SMALL)


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def reference(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="thenig aé", max_size=40))
def test_transducer_merges_lowest_ranks_first(text):
    data = text.encode()
    assert bpe.Transducer(SMALL).encode(data) == (reference(SMALL)._encode_single_piece(data) if data else [])


def test_odd_texts_match(rank_file):
    encoder, other = bpe.TextEncoder(rank_file), reference(bpe.read_ranks(rank_file.splitlines()))
    texts = ["", " ", "   ", "a  b", "\n\n x", "it's  John's\t\r\n", "été 漢字\U0001f642!", "<|endoftext|>", "x" * 30_000,
             "漢字" * 9_000, " 12345 6.7", "word \n next", " 　 a", "é ‍"]
    for text in texts:
        assert encoder.encode(text) == np.array(other.encode_ordinary(text), "<u4").tobytes(), text[:20]


def test_forgotten_states_change_nothing(rank_file, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_STEPS", 20)
    monkeypatch.setattr(bpe, "KEPT_WORDS", 5)
    encoder, other = bpe.TextEncoder(rank_file), reference(bpe.read_ranks(rank_file.splitlines()))
    for text in ("several different words here and there again", "other unseen phrases follow those words") * 3:
        assert encoder.encode(text) == np.array(other.encode_ordinary(text), "<u4").tobytes()


def test_words_of_letters_need_no_split(rank_file):
    encoder, other = bpe.TextEncoder(rank_file), reference(bpe.read_ranks(rank_file.splitlines()))
    encoder.encode("")
    encoder.split = None
    for text in ("Several unusualish words", "été", " Überwörtlich"):
        assert encoder.encode(text) == np.array(other.encode_ordinary(text), "<u4").tobytes()


def test_characters_leave_the_stream_when_complete():
    stream = bpe.TextStream({0: b"a\xf0\x9f", 1: b"\x99", 2: b"\x82b", 3: b"\xc3"})
    assert [stream.feed([i]) for i in (0, 1, 2, 3)] == ["a", "", "\U0001f642b", ""]
    assert stream.close() == "�"


def test_tables_with_nulls_repeats_and_extra_columns(spark):
    rows = [(1, "Hello there", "x"), (1, "Hello there", "x"), (None, "no id", None), (2, None, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = [tuple(r) for r in bpe.decode_texts(bpe.encode_texts(docs)).select("doc_id", "text").collect()]
    assert sorted(found, key=repr) == sorted([(d, t or "") for d, t, _ in rows], key=repr)
    assert bpe.decode_texts(bpe.encode_texts(docs.limit(0))).count() == 0


def test_report_gives_checksums(spark, tmp_path, rank_file):
    texts = {5: "The cat sat.\nOn the mat", 6: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    other = reference(bpe.read_ranks(rank_file.splitlines()))
    for row in bpe.token_report(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]] or ""
        ids = np.array(other.encode_ordinary(text), "<u4")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
