"""Benchmark decontamination: find test passages inside documents.

Each task indexes its documents shard by shard with an FM-index over word
numbers and searches all test phrases in it backwards. Only stretches of words
that occur in some test item can hold a phrase, so the index covers just these.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.llm.common import (ALPHANUMERIC, LOWER, find_words, hash_text_words, hash_words, map_batches,
                                number_words, read_table, table_bytes, text_slices)

WINDOW_WORDS = 13
# Test items are searched in groups of about this many bytes, so a broadcast stays small.
ITEM_BLOCK_BYTES = 8_000_000
SAMPLE_EVERY = 8


class WaveletRanks:
    """How often a symbol occurs before a place, in one step per bit of the symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            place = np.where(one, zeros + before[place], place - before[place])
            start = np.where(one, zeros + before[start], start - before[start])
        return place - start


class FMIndex:
    """Full-text index of a sequence of positive word numbers, zero between stretches."""

    def __init__(self, sequence: np.ndarray, largest: int):
        text = np.append(sequence, 0)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        self.ranks = WaveletRanks(self.last, largest)
        # Stretch starts are sampled too, so no step back ever crosses a gap.
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.position = np.where(sampled, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) that start with each phrase (one per line, left-aligned)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for step in range(int(lengths.max(initial=0))):
            at = np.flatnonzero((lengths > step) & (low < high))
            word = phrases[at, lengths[at] - 1 - step]
            low[at] = self.below[word] + self.ranks.rank(word, low[at])
            high[at] = self.below[word] + self.ranks.rank(word, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back to the nearest sampled position."""
        rows, found, steps = rows.copy(), np.full(len(rows), -1), 0
        left = np.arange(len(rows))
        while len(left):
            known = self.position[rows[left]]
            done = known >= 0
            found[left[done]] = known[done] + steps
            left = left[~done]
            word = self.last[rows[left]]
            rows[left] = self.below[word] + self.ranks.rank(word, rows[left])
            steps += 1
        return found


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by sorting on prefixes of doubling length."""
    # The end mark and the gaps between stretches are made distinct, so long runs of gaps settle at once.
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    gaps = np.flatnonzero(text == 0)
    rank += len(gaps)
    rank[gaps] = np.arange(len(gaps))[::-1]
    width = 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-width or None] = rank[width:] + 1
        key = rank * (rank.max() + follow.max() + 2) + follow
        order = np.argsort(key, kind="stable")
        change = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = change
        if change[-1] == len(text) - 1:
            return order
        width *= 2


class Phrases:
    """The distinct windows of a group of test items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashed = [(item, hash_text_words(text or "", ALPHANUMERIC)) for item, text in items]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in hashed)]))
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in hashed:
            numbers = (np.searchsorted(self.vocabulary, words) + 1).tolist()
            for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners.setdefault(tuple(numbers[start:start + window]), set()).add(item)
        self.lengths = np.array([len(x) for x in owners], np.int64)
        self.numbers = np.zeros((len(owners), window), np.int64)
        for line, words in zip(self.numbers, owners):
            line[:len(words)] = words
        self.owners = [sorted(x) for x in owners.values()]


def find_in_shard(phrases: Phrases, numbers: np.ndarray, first_words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield (phrase, first word, end word) for every occurrence in a shard of documents."""
    if not len(phrases.lengths) or not len(numbers):
        return
    # Stretches of known words, broken at document borders, and long enough for a phrase.
    row = np.searchsorted(first_words, np.arange(len(numbers)), "right")
    known = numbers > 0
    change = np.flatnonzero(np.diff(np.where(known, row, 0), prepend=0, append=0))
    stretch = [(a, b) for a, b in zip(change[:-1], change[1:])
               if known[a] and b - a >= phrases.lengths.min()]
    if not stretch:
        return
    places = np.concatenate([np.r_[a:b + 1] for a, b in stretch])
    ends = np.cumsum([b - a + 1 for a, b in stretch]) - 1
    sequence = numbers[np.minimum(places, len(numbers) - 1)]
    sequence[ends] = 0
    index = FMIndex(sequence, len(phrases.vocabulary))
    low, high = index.search(phrases.numbers, phrases.lengths)
    hit = np.flatnonzero(high > low)
    counts = high[hit] - low[hit]
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low[hit], counts)
    which = np.repeat(hit, counts)
    start = places[index.locate(rows)]
    yield from zip(which.tolist(), start.tolist(), (start + phrases.lengths[which]).tolist())


def merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda x: x["first"]):
        if out and span["first"] <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word spans of every document that stand in any occurrence of a test phrase.

    A phrase is ``window`` consecutive words of an item's text, or the whole text
    of a shorter one. Returns one row per row of ``docs``: the row itself as the
    struct ``row``, n_words, n_hit (words inside spans), spans (words from 0, end
    exclusive, merged) and items (ids, as text, of the items found).
    Null and empty texts have no words; items without an id or words find nothing;
    repeated items count once. Only ``text`` and ``item_id`` are read, so other
    columns may have any name.
    """
    known = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    blocks = max(1, ceil(table_bytes(known, "text") / ITEM_BLOCK_BYTES))
    known = known.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = docs.select(F.struct("*").alias("row"), F.expr("0L").alias("n_words"),
                        F.expr("cast(array() as array<struct<first:long,last:long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    # Each pass searches one group of items and adds what it finds to the row.
    for block in range(blocks):
        rows = known.where(F.col("block") == block).select("item_id", "text").distinct().collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(x) for x in rows], window))
        found = map_batches(found, _finder(phrases), found.schema)
    zero = F.expr("0L")
    covered = F.aggregate("spans", zero, lambda n, span: n + span["last"] - span["first"])
    return found.select("row", "n_words", covered.alias("n_hit"), "spans", "items")


def _finder(phrases):
    def search(batches):
        for batch in batches:
            spans, items, n_words = batch.column("spans").to_pylist(), batch.column("items").to_pylist(), []
            for row, _, data, offsets in text_slices(pc.struct_field(batch.column("row"), "text")):
                data = LOWER[data]
                starts, ends, first_words = find_words(data, offsets, ALPHANUMERIC)
                n_words.append(np.diff(first_words))
                numbers = number_words(phrases.value.vocabulary, hash_words(data, starts, ends))
                for which, first, last in find_in_shard(phrases.value, numbers, first_words):
                    doc = int(np.searchsorted(first_words, first, "right")) - 1
                    spans[row + doc].append({"first": first - int(first_words[doc]), "last": last - int(first_words[doc])})
                    items[row + doc].extend(phrases.value.owners[which])
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])),
                pa.array(map(merged, spans), batch.schema.field("spans").type),
                pa.array([sorted(set(x)) for x in items], batch.schema.field("items").type),
            ], schema=batch.schema)
    return search


def is_contaminated() -> F.Column:
    """At least one word in twenty stands in a test phrase."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats test items, and which ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_passages(docs, read_table(spark, root, "benchmark")).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns unchanged."""
    return find_passages(docs, items).where(~is_contaminated()).select("row.*")
