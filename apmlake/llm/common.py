"""Shared helpers: stored intermediate tables, Arrow map steps, words in UTF-8 buffers.

Words are found and hashed on the raw bytes of a whole batch at once, so no
Python object is made per word. Texts are cut into slices that fit a processor's
cache (always at row borders), which also bounds the working memory of a task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apmlake.session import new_run_dir, ship_by_value

SLICE_BYTES = 250_000

# Byte tables: A-Z to a-z, and which bytes belong to a word.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0xD6E8FEB86659FD93)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: later steps and retried tasks reread the files instead of
    repeating the work, also after an executor is lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with a function that needs no installed package on executors."""
    ship_by_value(sys.modules[__name__], sys.modules[function.__module__])
    return df.mapInArrow(function, schema)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) of a string column; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, positions, values = column.buffers()
    offsets = np.frombuffer(positions, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``letters``, and each row's first word.

    Rows never share a word. The last array has one entry more than there are rows.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    first[borders] = inside[1:-1][borders]
    last[borders - 1] = inside[1:-1][borders - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; equal words have equal hashes everywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    codes = BYTE_CODES[data[place + np.repeat(starts, lengths)]] * powers[place]
    return _mix(np.add.reduceat(codes, firsts))


def hash_text_words(text: str, letters: np.ndarray) -> np.ndarray:
    """The word hashes of one text, for small dictionaries."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    starts, ends, _ = find_words(data, np.array([0, len(data)]), letters)
    return hash_words(data, starts, ends)


def number_words(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places (from 1) of word hashes in a sorted vocabulary of hashes; 0 for any other word."""
    if not len(vocabulary):
        return np.zeros(len(words), np.int64)
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[place] == words, place + 1, 0)


def rows_between(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive borders; zero for empty stretches."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[borders[1:]] - total[borders[:-1]]


def table_bytes(df: DataFrame, column: str) -> int:
    """Total UTF-8 length of a text column."""
    return df.selectExpr(f"coalesce(sum(octet_length({column})), 0) as n").first()["n"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
