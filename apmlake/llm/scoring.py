"""Score texts by a language model: bits predicted from counted contexts and mixed online.

The model reads a text as its lower-case words, each followed by a space, and an end
mark. Three contexts (the last two bytes, the last four, the word so far) each predict
the next bit from counts over the training documents. Every context has counts of its
own, so the model grows with the corpus. The counts are cut into spans of the contexts'
hashes; a task holds one span and answers for what each block of texts asks of it. The
predictions are mixed in the logistic domain by weights that the bit's place in its byte
selects. The weights are adapted while a text is read, from what has been read, so the
bits' probabilities multiply to the probability of the text. Word counts come from the
same contexts: a word occurs as often as a space follows it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.llm import common
from apmlake.llm.common import (BASE, BYTE_CODES, LOWER, NOT_SPACE, _mix, find_words, map_batches, read_table, stored,
                                table_bytes, text_slices)
from apmlake.session import ship_by_value

CONTEXTS = 3
# Log-odds are kept in steps of 1/12, up to about 10.
STEPS_PER_UNIT = 12
# The weights change after so many bytes of a text.
BLOCK = 32
FIRST_WEIGHT, RATE = 0.4, 0.01
# Added to every count, so nothing is impossible.
PRIOR = 0.3
# The low nine bits of a key where a word or a text ends: the word context's mark and the byte.
WORD = 256
TOKEN_ENDS = np.array([WORD | 32, WORD | 10], np.uint64)
# Texts of about so many bytes are read and scored together, so many of them side by side.
GROUP_BYTES, MIXED_ROWS = 1_000_000, 256
# A block of texts asks for each of its contexts once; there is one span of contexts for
# about so many bytes of text.
BLOCK_BYTES, SPAN_BYTES = 32_000_000, 16_000_000

COUNTED = "block long, texts binary, span long, keys binary, counts binary"
SCORED = ("doc_id long, held_out boolean, n_bytes long, score double, n_tokens long, n_known long, log_count double, "
          "train_tokens long, train_words long")


def word_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row borders): rows as the model reads them."""
    data = LOWER[data]
    starts, ends, first_words = find_words(data, offsets, NOT_SPACE)
    # An end mark is a word without bytes of its own.
    lengths = np.insert(ends - starts, first_words[1:], 0)
    marks = first_words[1:] + np.arange(len(offsets) - 1)
    after = np.cumsum(lengths + 1) - 1
    stream = np.empty(len(data[NOT_SPACE[data]]) + len(lengths), np.uint8)
    own = np.ones(len(stream), bool)
    own[after] = False
    stream[own] = data[NOT_SPACE[data]]
    stream[after] = 32
    stream[after[marks]] = 10
    return stream, np.append(0, after[marks] + 1)


def context_keys(stream: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Every byte in each of its contexts: (contexts, bytes).

    A key is 55 bits of the context's hash, a mark for words, then the byte itself.
    """
    # The four bytes before each one, read as a number whose high bytes are the latest.
    padded = np.append(np.zeros(4, np.uint8), stream)
    four = np.ndarray(len(stream), "<u4", padded, strides=1).astype(np.uint64)
    for early in range(4):
        at = borders[:-1] + early
        four[at[at < borders[1:]]] &= np.uint64(2 ** 32 - 2 ** (32 - 8 * early))
    two = four >> np.uint64(16)
    # The word so far: a running sum of its bytes' codes, from the last space on.
    starts = np.append(0, np.flatnonzero((stream[:-1] == 32) | (stream[:-1] == 10)) + 1)
    lengths = np.diff(starts, append=len(stream))
    place = np.arange(len(stream)) - np.repeat(starts, lengths)
    codes = BYTE_CODES[stream] * np.cumprod(np.full(int(lengths.max(initial=1)), BASE))[place]
    before = np.cumsum(codes) - codes
    word = before - np.repeat(before[starts], lengths)
    keys = np.empty((CONTEXTS, len(stream)), np.uint64)
    for own, value, code, mark in zip(keys, (two, four, word), BYTE_CODES, (0, 0, WORD)):
        own[:] = _mix(value + code) & np.uint64(2 ** 64 - 512) | np.uint64(mark) | stream
    return keys


def count_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of sorted ``keys``, and how often each occurs."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def place_finder(known: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that finds the places in ``known`` of values that it has; it has each once."""
    tables, left = [], np.arange(len(known), dtype=np.int32)

    def slots(values, code, shift):
        return (values * code >> shift).view(np.int64)

    # A value whose slot another one took is placed in the next table.
    for code in BYTE_CODES | np.uint64(1):
        if not len(left):
            break
        bits = (2 * len(left)).bit_length()
        table, own = np.zeros(1 << bits, np.int32), slots(known[left], code, np.uint64(64 - bits))
        table[own] = left
        left = left[table[own] != left]
        tables.append((table, code, np.uint64(64 - bits)))

    def find(wanted):
        found = tables[0][0].take(slots(wanted, *tables[0][1:]))
        missed = np.flatnonzero(known.take(found) != wanted)
        for table, *hashed in tables[1:]:
            if not len(missed):
                break
            values = wanted[missed]
            found[missed] = places = table.take(slots(values, *hashed))
            missed = missed[known.take(places) != values]
        return found

    return find


def bit_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every key, the log-odds of its byte's eight bits, each given those before it.

    ``keys`` are sorted, each once. One 64-bit number holds the eight, as signed bytes
    in steps of 1/12.
    """
    odds = np.empty((len(keys), 8), np.int8)
    sums = []
    for open_bits in range(8, -1, -1):
        # All bytes of the context that begin with the same bits stand together.
        lengths = count_sorted(keys >> np.uint64(open_bits))[1]
        starts = np.cumsum(lengths) - lengths
        sums.append(np.repeat(np.add.reduceat(counts, starts), lengths))
    for bit in range(8):
        own, both = sums[bit + 1], sums[bit]
        step = np.log((own + PRIOR) / (both - own + PRIOR)) * STEPS_PER_UNIT
        odds[:, bit] = np.clip(np.round(step), -127, 127)
    return odds.view(np.int64).ravel()


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], n * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def pack_texts(texts: pa.RecordBatch) -> bytes:
    """A group of rows, compressed together."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as writer:
        writer.write_batch(texts)
    return sink.getvalue().to_pybytes()


def ends_token(keys: np.ndarray) -> np.ndarray:
    """Which keys stand for the end of a word or text, so that their count is the token's."""
    low = keys & np.uint64(511)
    return (low == TOKEN_ENDS[0]) | (low == TOKEN_ENDS[1])


def count_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and how often each occurs."""
    joined = np.concatenate(keys, axis=None)
    joined.sort()
    return count_sorted(joined)


def sum_counts(groups: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several sets of sorted keys with counts as one."""
    every = count_sorted(np.sort(np.concatenate([keys for keys, _ in groups])))[0]
    total = np.zeros(len(every), np.int64)
    for keys, n in groups:
        if n.any():
            total[np.searchsorted(every, keys)] += n
    return every, total


def count_corpus(rows: DataFrame, span_bits: int) -> DataFrame:
    """Two kinds of rows, with null in each other's columns.

    Groups of texts with the block they belong to; and for each block and span the keys
    that the block's texts have in their contexts, with the counts of those in training texts.
    """
    names = [x.split()[0] for x in COUNTED.split(", ")]
    types = dict(zip(names, [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]))

    def filled(**columns):
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns[x].cast(types[x]) if x in columns else pa.nulls(size, types[x]) for x in names], names)

    def spans(block, groups):
        every, total = sum_counts(groups)
        own = every >> np.uint64(64 - span_bits) if span_bits else np.zeros(len(every), np.uint64)
        present, sizes = count_sorted(own)
        cuts = np.append(0, np.cumsum(sizes))
        packed = [(pack(np.diff(every[a:b], prepend=np.uint64(0))), pack(total[a:b].astype(np.uint32))) for a, b in zip(cuts[:-1], cuts[1:])]
        return filled(block=pa.array(np.full(len(present), block)), span=pa.array(present.astype(np.int64)),
                      keys=pa.array([x[0] for x in packed], pa.binary()), counts=pa.array([x[1] for x in packed], pa.binary()))

    def count(batches):
        block, size, groups = None, 0, []
        for batch in batches:
            # Texts of like length are read side by side with the fewest steps.
            unused = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            order = np.lexsort([pc.fill_null(pc.binary_length(batch.column("text")), 0), unused])
            batch, unused = batch.take(pa.array(order)), unused[order]
            keys, held, waiting, first = [], [], 0, 0
            for row, end, data, offsets in text_slices(batch.column("text")):
                stream, borders = word_stream(data, offsets)
                own, trained = context_keys(stream, borders), borders[np.searchsorted(unused[row:end], True)]
                keys.append(own[:, :trained])
                held.append(own[:, trained:])
                waiting += len(stream)
                if waiting >= GROUP_BYTES or end == batch.num_rows:
                    if block is None:
                        block = batch.column("row_id")[first].as_py()
                    texts = batch.select(["doc_id", "held_out", "text"]).slice(first, end - first)
                    yield filled(block=pa.array([block]), texts=pa.array([pack_texts(texts)], pa.binary()))
                    unseen = count_keys(held)[0]
                    groups += [count_keys(keys), (unseen, np.zeros(len(unseen), np.int64))]
                    size += waiting
                    keys, held, waiting, first = [], [], 0, end
                    if size >= BLOCK_BYTES:
                        yield spans(block, groups)
                        block, size, groups = None, 0, []
        if groups:
            yield spans(block, groups)

    return stored(map_batches(rows, count, COUNTED), "corpus-counts")


def context_odds(counted: DataFrame) -> DataFrame:
    """Each block's keys in each span, with their log-odds and the counts of those that end a token.

    One row of every span also has the span's numbers of training tokens and of different ones.
    """
    def rate(table):
        groups = [(np.cumsum(unpack(keys.as_py(), np.uint64)), unpack(n.as_py(), np.uint32)) for keys, n in zip(table["keys"], table["counts"])]
        every, total = sum_counts(groups)
        odds, tokens = bit_odds(every, total), np.where(ends_token(every), total, 0)
        answers = []
        for keys, _ in groups:
            places = np.searchsorted(every, keys)
            answers.append((pack(odds[places]), pack(total[places[ends_token(keys)]])))
        sums = [[int(x)] + [0] * (len(groups) - 1) for x in (tokens.sum(), np.count_nonzero(tokens))]
        return pa.table([table["block"], table["span"], table["keys"], *(pa.array(x, pa.binary()) for x in zip(*answers)), *map(pa.array, sums)],
                        ["block", "span", "keys", "odds", "tokens", "train_tokens", "train_words"])

    ship_by_value(common, sys.modules[__name__])
    asked = counted.where("span is not null").select("block", "span", "keys", "counts")
    return asked.groupBy("span").applyInArrow(
        rate, "block long, span long, keys binary, odds binary, tokens binary, train_tokens long, train_words long")


def mixed_scores(places: np.ndarray, sizes: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Log10 probability of every row.

    ``places`` tell where in ``odds`` each byte stands for each of its contexts, one row
    after the other, and ``sizes`` are the rows' bytes. Rows of like length are mixed side by side.
    """
    order, begins, out = np.argsort(-sizes, kind="stable"), np.cumsum(sizes) - sizes, np.empty(len(sizes))
    for first in range(0, len(order), MIXED_ROWS):
        own = order[first:first + MIXED_ROWS]
        out[own] = mix_rows(places, begins[own], sizes[own], odds)
    return out / np.log(10)


def mix_rows(places: np.ndarray, begins: np.ndarray, sizes: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Natural log probability of rows, longest first, one block of bytes after another."""
    # The weights are negative, so the mix is the log-odds against a bit.
    weights = np.full((CONTEXTS, len(sizes) * 8), -FIRST_WEIGHT / STEPS_PER_UNIT, np.float32)
    most = np.full(len(sizes) * 8, 60, np.float32)
    total, block = np.zeros(len(sizes)), np.arange(BLOCK)[:, None]
    for done in range(0, int(sizes.max(initial=0)), BLOCK):
        rows = int(np.searchsorted(-sizes, -done, "left"))
        at = begins[:rows] + done + block
        full = int(np.searchsorted(-sizes, -(done + BLOCK), "right"))
        ended = done + block >= sizes[full:rows]
        at[:, full:][ended] = 0
        steps = [odds.take(place.take(at)).view(np.int8).astype(np.float32) for place in places]
        weight = weights[:, :rows * 8]
        wrong = steps[0] * weight[0]
        for step, own in zip(steps[1:], weight[1:]):
            wrong += step * own
        # A bit that came has probability 1 / (1 + wrong).
        np.minimum(wrong, most[:rows * 8], out=wrong)
        np.exp(wrong, out=wrong)
        wrong.reshape(BLOCK, rows, 8)[:, full:][ended] = 0
        sure = wrong + np.float32(1)
        wrong /= sure
        total[:rows] -= np.log(sure, out=sure).sum(axis=0).reshape(rows, 8).sum(axis=1)
        for step, own in zip(steps, weight):
            step *= wrong
            own -= np.float32(RATE / STEPS_PER_UNIT ** 2) * step.sum(axis=0)
    return total


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` by a model of the rows where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by word counts plus one),
    score (log10 probability by the mixed model) and n_bytes (as the model reads them).
    Null texts count as empty: one end mark. Repeated rows are counted and scored as
    often as they occur. Without training rows every bit and word is equally likely.
    Only doc_id, text and the columns of ``held_out`` are read.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counted = count_corpus(rows, (table_bytes(docs, "text") // SPAN_BYTES).bit_length())

    def score(texts, answers):
        answers = answers.sort_by("span")
        asked = np.concatenate([np.cumsum(unpack(x.as_py(), np.uint64)) for x in answers["keys"]])
        odds = np.concatenate([unpack(x.as_py(), np.int64) for x in answers["odds"]])
        counts = np.full(len(asked), -1)
        find = place_finder(asked)
        counts[ends_token(asked)] = np.concatenate([unpack(x.as_py(), np.int64) for x in answers["tokens"]])
        # The sums that came with this block's answers stand in its first row.
        sums = [sum(answers[x].to_pylist()) for x in ("train_tokens", "train_words")]
        found = []
        for packed in texts["texts"]:
            group = pa.ipc.open_stream(packed.as_py()).read_next_batch()
            slices = [word_stream(data, offsets) for _, _, data, offsets in text_slices(group.column("text"))]
            sizes = np.concatenate([np.diff(borders) for _, borders in slices])
            places = np.concatenate([[find(keys) for keys in context_keys(*x)] for x in slices], axis=1)
            columns = [sizes, mixed_scores(places, sizes, odds), *count_tokens(counts[places[-1]], sizes)]
            columns += [np.append(x, np.zeros(len(sizes) - 1, np.int64)) for x in sums]
            found.append(pa.RecordBatch.from_arrays([group.column("doc_id"), group.column("held_out"), *map(pa.array, columns)],
                                                    [x.split()[0] for x in SCORED.split(", ")]))
            sums = [0, 0]
        return pa.Table.from_batches(found)

    texts = counted.where("span is null").select("block", "texts")
    scored = stored(texts.groupBy("block").cogroup(context_odds(counted).groupBy("block")).applyInArrow(score, SCORED), "scored-texts")
    n, v = scored.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("train_tokens", "train_words"))).first()
    base_score = F.col("log_count") - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                         base_score.alias("base_score"), "score", "n_bytes")


def count_tokens(counts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Per row: tokens, tokens seen in training, and the sum of log10(count + 1).

    ``counts`` has every byte's number in training where it ends a token, else -1.
    """
    starts = np.cumsum(sizes) - sizes
    values = (counts >= 0).astype(np.int64), (counts > 0).astype(np.int64), np.log10(np.maximum(counts, 0) + 1.0)
    return [np.add.reduceat(x, starts) for x in values]


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score; one in seven is held out of the training, by a checksum of its id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, root, "documents"), held_out)
