"""Pack documents into training sequences, with as little padding as possible.

Best-fit decreasing needs only how many pieces there are of each length, at most
one count per token of a sequence. The driver places these counts, not the pieces;
each piece then looks up its place by its length and its rank among equals.
"""

from __future__ import annotations

import os
import re
import zlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apmlake.llm.common import map_batches, read_table, stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
# Ranks are counted in groups of about this many equally long pieces.
RANK_GROUP = 20_000
# Encoded words kept by a worker process.
KEPT_WORDS = 600_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    Tokens of this vocabulary never cross white space, so a text's ids are its
    words' ids in order. Words of ASCII and Latin letters go straight to the
    merge model; any other word takes the tokenizer's own full path.
    """

    PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ňŊ-ž]+")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zÀ-ž]+|[0-9]|[^a-z0-9À-ž]+")
    # Bytes stand for themselves where they print; the others are numbered from 256.
    PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
    BYTES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}

    def __init__(self, definition: str):
        self.definition = definition
        self.known: dict[str, bytes] | None = None

    def _start(self) -> None:
        """Load the tokenizer where it is first used, and forget all words."""
        from tokenizers import Tokenizer

        if self.known is None:
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.model = self.tokenizer.model
        self.known = {"": b""}

    def encode_word(self, word: str) -> bytes:
        if not self.PLAIN.fullmatch(word) or "<|" in word:
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        parts = self.PARTS.findall(word.lower())
        if parts != [word]:
            return b"".join(map(self.word_ids, parts))
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.BYTES))
        return np.array([token.id for token in tokens], "<u4").tobytes()

    def word_ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self.encode_word(word)
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if self.known is None or len(self.known) > KEPT_WORDS:
            self._start()
        return b"".join(map(self.word_ids, text.replace("\n", " ").split(" ")))


class OpenBins:
    """Segment tree over the room left in open bins: find the tightest that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # per room: runs (first bin, count)

    def _update(self, room: int) -> None:
        at = room + self.leaves
        self.any[at] = bool(self.bins[room])
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room:
            self.bins[room].append((first, count))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.bins[room].pop()
        self._update(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that some open bin has."""
        at = length + self.leaves
        while not self.any[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Returns runs (length, first rank, first bin, offset): the pieces of that length
    from that rank on go to successive bins, at that offset.
    """
    bins, used, runs = OpenBins(size), 0, []
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            room = bins.tightest(length)
            if room is None:
                # No open bin fits: open as many as the rest of these pieces fill.
                first, count, room = used, ceil((counts[length] - rank) / (size // length)), size
                used += count
            else:
                first, count = bins.take(room)
            placed = min(count, counts[length] - rank)
            runs.append((length, rank, first, size - room))
            bins.add(room - length, first, placed)
            if count > placed:
                bins.add(room, first + placed, count - placed)
            rank += placed
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """Each document's ids and an end token, cut into pieces of at most ``size``."""
    with open(tokenizer, encoding="utf-8") as file:
        # A worker process keeps what is sent to it, and so the encoder's words, from task to task.
        encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))

    def cut(batches):
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc, text in zip(batch.column("doc_id").to_pylist(), (x.as_py() for x in batch.column("text"))):
                ids = encoder.value.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at:at + 4 * size]
                    for column, value in zip(columns, (doc, piece, at // 4, len(own) // 4, zlib.crc32(own))):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select("doc_id", "text"), cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer file whose tokens don't cross white
    space; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    Only documents longer than ``size`` are cut. A null or empty text is one end
    token. Repeated rows are packed as often as they occur. Only ``doc_id`` and
    ``text`` are read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, path, size), "pieces")
    counts = {x["length"]: x["count"] for x in pieces.groupBy("length").count().collect()}
    runs = np.array(best_fit(counts, size), np.int64).reshape(-1, 4)
    # A piece's rank among equally long ones: pieces before its group, and its place in the group.
    groups = max(1, ceil(max(counts.values(), default=0) / RANK_GROUP))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = grouped.groupBy("length", "group").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).drop("count")
    ranked = grouped.withColumn("place", F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")))
    ranked = ranked.join(before, ["length", "group"]).withColumn("rank", F.col("before") + F.col("place") - 1)
    return map_batches(ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank"), _placer(runs),
                       PIECES + ", sequence_id long, offset long")


def _placer(runs: np.ndarray):
    """Look up each piece's run: the last one of its length that starts at or before its rank."""
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    span = np.int64(1) << 44
    keys = runs[:, 0] * span + runs[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            run = runs[np.searchsorted(keys, length * span + rank, "right") - 1]
            columns = [batch.column(x) for x in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return place


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
