"""Byte-level BPE: texts to token ids by a finite-state transducer, and ids back to text.

A sequence of tokens is the right encoding of its bytes exactly when each two
neighbours are the right encoding of theirs. So the merges compile into a transducer
that reads one byte at a time. Its state holds every place where a token may still have
begun, with the token before that place. Each step gives the last token of all that was
read so far; followed back from the end, these are the sequence. A token has a greatest
length, which bounds the open places. States and their steps are made when a text first
needs them.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.llm.common import map_batches, read_table

# How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker process starts its steps anew beyond this number, and forgets encoded words
# that were not used while so many others came.
KEPT_STEPS, KEPT_WORDS = 280_000, 230_000
LONGEST_KEPT = 100
# Writers of short id lists as little-endian unsigned 32-bit numbers.
PACKED = [struct.Struct(f"<{n}I").pack for n in range(32)]
# Results leave a task in batches of about this many bytes; ids are decoded so many at a time.
BATCH_BYTES, DECODED_IDS = 4_000_000, 50_000


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Tokens with their ranks, from lines of base64 text and number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Turns bytes into the tokens that merging the lowest rank first would give.

    Every merged token must rank after the two that it is merged from.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {begun: begun for token in ranks for begun in (token[:end] for end in range(1, len(token)))}
        self.bytes = [bytes([x]) for x in range(256)]
        self.halves: dict[int, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        start = (b"", None)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int | None, int], bool] = {}

    def merged_from(self, token: int) -> list[int]:
        """The tokens that stand in the token's place just before its own merge: two, or one for a byte."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                least = min(ranks)
                if least >= token:
                    break
                at = ranks.index(least)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = [self.ranks[part] for part in parts]
        return self.halves[token]

    def may_follow(self, before: int | None, token: int) -> bool:
        """Whether merging leaves the two tokens side by side; with None, whether it ever makes the token.

        Takes back the merges of both, the last one first: no two tokens that touch where
        they meet may have merged earlier. Of equal merges the left one comes first.
        """
        pair = (before, token)
        found = self.pairs.get(pair)
        if found is None:
            found = len(self.merged_from(token)) < 3 and (before is None or len(self.merged_from(before)) < 3)
            end = len(self.tokens)
            while found and before is not None:
                if self.ranks.get(self.tokens[before] + self.tokens[token], end) < end:
                    found = False
                left, right = self.merged_from(before), self.merged_from(token)
                if len(left) > 1 and (len(right) == 1 or before > token):
                    end, before = before, left[1]
                elif len(right) > 1:
                    end, token = token + 1, right[0]
                else:
                    break
            self.pairs[pair] = found
        return found

    def _step(self, number: int, byte: int) -> tuple[int, int]:
        """Make the step from a state by a byte: the next state, and the last token up to there.

        A state is a flat tuple: what was read since an open place, the token before it, and so on.
        """
        places = iter(self.states[number])
        going, ended, byte_read = [], None, self.bytes[byte]
        for begun, before in zip(places, places):
            begun += byte_read
            shared = self.beginnings.get(begun)
            if shared is not None:
                going += (shared, before)
            if ended is None:
                rank = self.ranks.get(begun)
                if rank is not None and self.may_follow(before, rank):
                    ended = rank
        state = (*going, b"", ended)
        following = self.numbers.setdefault(state, len(self.states))
        if following == len(self.states):
            self.states.append(state)
        step = self.steps[number << 8 | byte] = following, ended
        return step

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(self.steps) > KEPT_STEPS:
            self._forget()
        at, last_tokens, steps = 0, [], self.steps
        for byte in data:
            at, token = steps.get(at << 8 | byte) or self._step(at, byte)
            last_tokens.append(token)
        out, end = [], len(data)
        while end:
            token = last_tokens[end - 1]
            out.append(token)
            end -= len(self.tokens[token])
        return out[::-1]


class MadeWhenMissing(dict):
    """A dictionary that asks a function for the values of keys it lacks."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        return self.make(key)


class TextEncoder:
    """Token ids of whole texts; made from a rank file's content, ready where it is first used."""

    def __init__(self, rank_file: bytes):
        self.rank_file = rank_file
        self.transducer: Transducer | None = None

    def _start(self) -> None:
        import regex

        if self.transducer is None:
            self.transducer = Transducer(read_ranks(self.rank_file.splitlines()))
            self.split = regex.compile(SPLIT).findall
            self.words: dict[str, bytes] = {}
        self.earlier, self.words = self.words, MadeWhenMissing(self._new_ids)

    def _encode_part(self, text: str) -> bytes:
        # Letters, also after one space, are a single piece.
        if not text[text[:1] == " ":].isalpha():
            pieces = self.split(text)
            if len(pieces) > 1:
                return b"".join(map(self.words.__getitem__, pieces))
        ids = self.transducer.encode(text.encode())
        return PACKED[len(ids)](*ids) if len(ids) < len(PACKED) else np.array(ids, "<u4").tobytes()

    def _new_ids(self, part: str) -> bytes:
        ids = self.earlier.get(part) or self._encode_part(part)
        if len(part) <= LONGEST_KEPT:
            self.words[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if self.transducer is None or len(self.words) > KEPT_WORDS:
            self._start()
        if "  " in text:
            return self._encode_part(text)
        # A single space always begins a piece, so the parts between spaces are encoded once each.
        first, *others = text.split(" ")
        return b"".join(map(self.words.__getitem__, [first, *[" " + word for word in others]]))


class TextStream:
    """Text of tokens that arrive bit by bit: a character leaves once its last byte is there."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def close(self) -> str:
        """What is left of a character cut short."""
        return self.characters.decode(b"", True)


def _rank_file(ranks: str | None) -> bytes:
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def _batches(rows: Iterable[tuple], schema: pa.Schema, size_of: int):
    """Rows as record batches of bounded size; the column at ``size_of`` holds the bulk."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[size_of]) + 50
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*waiting), schema)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*waiting), schema)], schema=schema)


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, ids): every row's token ids, packed as little-endian unsigned 32-bit numbers.

    ``ranks`` is the path of a file with a base64 token and its rank in each line, by
    default ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names. There
    are no special tokens: their names in a text are ordinary text. A null or empty text
    has no ids. Repeated rows and null ids stay as they are; only ``doc_id`` and ``text``
    are read. Letters and digits are those of the ``regex`` library's Unicode version.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(_rank_file(ranks)))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode(batches):
        for batch in batches:
            texts = (x.as_py() for x in batch.column("text"))
            rows = ((doc, encoder.value.encode(text or "")) for doc, text in zip(batch.column("doc_id").to_pylist(), texts))
            yield from _batches(rows, schema, 1)

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, ids, text): the text of every row's packed ids.

    Bytes that are no UTF-8, as a cut sequence may have, become replacement characters.
    Null ids give an empty text; an id without a token is an error.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(_rank_file(ranks))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def decode(batches):
        tokens = {rank: token for token, rank in read_ranks(sent.value.splitlines()).items()}

        def text_of(ids: bytes) -> str:
            stream, numbers = TextStream(tokens), np.frombuffer(ids, "<u4")
            parts = [stream.feed(numbers[at:at + DECODED_IDS].tolist()) for at in range(0, len(numbers), DECODED_IDS)]
            return "".join([*parts, stream.close()])

        for batch in batches:
            rows = ((doc, ids, text_of(ids or b"")) for doc, ids in
                    zip(batch.column("doc_id").to_pylist(), (x.as_py() for x in batch.column("ids"))))
            yield from _batches(rows, schema, 2)

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, text string")


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text decoded from them."""
    decoded = decode_texts(encode_texts(read_table(spark, root, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
