"""Phrases whose words stand together far more often than apart.

A phrase's count is the number of leaves below it in a suffix tree of the texts, which is
built in parts. Pairs of words are counted first: a suffix is of use only as far as each of
its pairs is frequent. The suffixes, cut there or after ``LONGEST`` words, are partitioned by
their first two words, so that a part fits in a task's memory; where one is too large, its
suffixes are parted by one more word. Each part then makes its subtrees alone: sorted suffixes,
whose shared beginnings are the tree's nodes.

A word stands for its 64-bit hash together with its language until its text is needed.
"""

from __future__ import annotations

import hashlib
import sys
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apmlake.llm import common
from apmlake.llm.common import BASE, LOWER, _mix, find_words, hash_words, map_batches, read_table, stored, text_slices
from apmlake.session import ship_by_value

LONGEST = 4
MIN_COUNT = 30
# A phrase is left out if this share of it stands within one and the same longer phrase.
WITHIN = 80
TOP = 2000
# Different suffixes that one task may hold. Parts are planned to have half as many.
PART_SUFFIXES = 3_000_000
# Size of the filters that hold back rare words and pairs. It is fixed: with very many
# frequent ones a filter lets more rare ones pass, which costs time and changes no count.
FILTER_BITS = 26
# Pairs are counted by so many bits of their hash. Two pairs with the same bits are counted
# together, so a rare one may pass, but no frequent one is held back.
PAIR_BITS = 40
# Texts of about so many bytes are counted and cut into suffixes together.
GROUP_BYTES = 8_000_000
BREAKS = np.zeros(256, np.int64)
BREAKS[[*b".,;:!?\n\v\f\r"]] = 1
LETTERS = BREAKS == 0
LETTERS[[*b" \t"]] = False


def read_words(batch: pa.RecordBatch):
    """Read lang and text in slices of rows.

    Yields lower-cased bytes, starts, ends and hashes of the words, whether each word's
    successor is in the same piece, and the words' rows.
    """
    langs = batch.column("lang").dictionary_encode()
    codes = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in langs.dictionary.to_pylist()], np.uint64)
    for row, end, data, offsets in text_slices(batch.column("text")):
        data = LOWER[data]
        starts, ends, first_words = find_words(data, offsets, LETTERS)
        rows = np.repeat(np.arange(row, end), np.diff(first_words))
        words = _mix(hash_words(data, starts, ends) ^ codes[langs.indices.to_numpy()[rows]])
        piece = np.cumsum(BREAKS[data])[starts]
        together = np.append((piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1]), False)[:len(words)]
        yield data, starts, ends, words, together, rows


def read_groups(batches):
    """Yield (batch, slices of ``read_words``) of a bounded number of bytes."""
    for batch in batches:
        group, size = [], 0
        for read in read_words(batch):
            group.append(read)
            size += len(read[0])
            if size >= GROUP_BYTES:
                yield batch, group
                group, size = [], 0
        if group:
            yield batch, group


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n, text) of every different word, summed over each group of texts."""
    def count(batches):
        for batch, read in read_groups(batches):
            base = np.cumsum([0, *[len(x[0]) for x in read]])
            data = np.concatenate([x[0] for x in read])
            starts, ends = (np.concatenate([x[i] + at for x, at in zip(read, base)]) for i in (1, 2))
            words, first, n = np.unique(np.concatenate([x[3] for x in read]), return_index=True, return_counts=True)
            starts, lengths = starts[first], (ends - starts)[first]
            offsets = np.append(0, np.cumsum(lengths))
            place = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, lengths)
            texts = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(data[place]))
            langs = batch.column("lang").take(pa.array(np.concatenate([x[5] for x in read])[first]))
            yield pa.RecordBatch.from_arrays([langs, pa.array(words.view(np.int64)), pa.array(n), texts.cast(pa.string())],
                                             ["lang", "word", "n", "text"])

    return map_batches(docs, count, "lang string, word long, n long, text string")


def frequent_filter(words: DataFrame) -> np.ndarray:
    """A bitmap with the places of all ``word`` values set."""
    place = F.shiftrightunsigned("word", 64 - FILTER_BITS)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    rows = words.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _passes(bitmap: np.ndarray, words: np.ndarray) -> np.ndarray:
    place = words >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every two successive words, of which the first ``PAIR_BITS`` bits are kept."""
    return _mix(words[:-1] * BASE + words[1:]) >> np.uint64(64 - PAIR_BITS) << np.uint64(64 - PAIR_BITS)


def count_pairs(docs: DataFrame, bitmap: np.ndarray, parts: int, min_count: int) -> DataFrame:
    """(word, n): the hashes of the pairs that occur ``min_count`` times, among words that pass the filter.

    Each task counts a range of the hashes; there are at least ``parts`` ranges.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)
    bits = np.uint64(64 - max(1, (parts - 1).bit_length()))

    def cut(batches):
        for _, read in read_groups(batches):
            words, together = (np.concatenate([x[i] for x in read]) for i in (3, 4))
            passes = _passes(sent.value, words)
            pairs, counts = np.unique(_pair_hashes(words)[together[:-1] & passes[:-1] & passes[1:]], return_counts=True)
            if not len(pairs):
                continue
            present, starts = np.unique(pairs >> bits, return_index=True)
            steps = [np.diff(x >> np.uint64(64 - PAIR_BITS), prepend=np.uint64(0)) for x in np.split(pairs, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(present.view(np.int64)), pa.array([_pack(x) for x in steps], pa.binary()),
                                              pa.array([_pack(x) for x in np.split(counts, starts[1:])], pa.binary())], ["part", "pairs", "counts"])

    def total(table):
        pairs = np.concatenate([np.cumsum(_unpack(x.as_py(), np.uint64)) for x in table["pairs"]])
        counts = np.concatenate([_unpack(x.as_py(), np.int64) for x in table["counts"]])
        order = np.argsort(pairs)
        pairs = pairs[order]
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        counts = np.add.reduceat(counts[order], starts)
        frequent = counts >= min_count
        hashes = pairs[starts[frequent]] << np.uint64(64 - PAIR_BITS)
        return pa.table([pa.array(hashes.view(np.int64)), pa.array(counts[frequent])], ["word", "n"])

    cuts = map_batches(docs, cut, "part long, pairs binary, counts binary")
    return stored(cuts.groupBy("part").applyInArrow(total, "word long, n long"), "frequent-pairs")


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", compression_level=5).compress(planes, asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pairs(codes: list[np.ndarray]) -> list[np.ndarray]:
    """Suffixes as two numbers each, which sort like the codes of their words (below 2^32)."""
    return [codes[i].astype(np.uint64) << np.uint64(32) | codes[i + 1].astype(np.uint64) for i in (0, 2)]


def _sorted_suffixes(pairs: list[np.ndarray], counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The different suffixes, sorted, as codes (suffixes x LONGEST), with their summed counts.

    Empties ``pairs``, so that the unsorted suffixes don't stay in memory.
    """
    order = np.lexsort((pairs[1], pairs[0]))
    second, first = pairs.pop()[order], pairs.pop()[order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[:len(order)])
    if counts is None:
        total = np.diff(np.append(starts, len(order)))
    else:
        total = np.add.reduceat(counts[order], starts) if len(order) else counts
    codes = np.empty((len(starts), LONGEST), np.uint32)
    for i, pair in ((0, first[starts]), (2, second[starts])):
        codes[:, i], codes[:, i + 1] = pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)
    return codes, total


def _parts(dictionary: np.ndarray, codes: np.ndarray, counts: np.ndarray, depth: int, parts: int):
    """Yield (part, number of suffixes, packed suffixes) by the hash of the first ``depth`` words."""
    key = np.zeros(len(codes), np.uint64)
    for i in range(depth):
        key = _mix(key + dictionary[codes[:, i]] + np.uint64(i + 1))
    part = (key % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    present, starts = np.unique(part[order], return_index=True)
    for own, at in zip(present, np.split(order, starts[1:])):
        used, inverse = np.unique(codes[at], return_inverse=True)
        yield int(own), len(at), _pack(dictionary[used]), _pack(inverse.reshape(-1, LONGEST).astype(np.uint32).T.ravel()), _pack(counts[at].astype(np.int64))


SUFFIXES = "part string, depth int, n_suffixes long, words binary, codes binary, counts binary"


def _suffix_batch(rows: list[tuple], part: str = "", depth: int = 2) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 5
    kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.binary()] * 3]
    names = [f"{part}/{x}" for x in columns[0]]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip([names, [depth] * len(names), *columns[1:]], kinds)],
                                      [x.split()[0] for x in SUFFIXES.split(", ")])


def suffix_parts(docs: DataFrame, bitmap: np.ndarray, parts: int) -> DataFrame:
    """The texts' suffixes of two to ``LONGEST`` words whose pairs pass the filter, partitioned by their first two words."""
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def cut(batches):
        for _, read in read_groups(batches):
            words, together = (np.concatenate([x[i] for x in read]) for i in (3, 4))
            together[:-1] &= _passes(sent.value, _pair_hashes(words))
            used = together | np.append(False, together)[:len(words)]
            dictionary, codes = np.unique(words[used], return_inverse=True)
            # Code 0 is "no word".
            code = np.zeros(len(words) + LONGEST, np.uint32)
            code[:len(words)][used] = codes + 1
            begins = np.flatnonzero(together)
            suffixes = np.zeros((LONGEST, len(begins)), np.uint32)
            going = np.ones(len(begins), bool)
            linked = np.append(together, np.zeros(LONGEST, bool))
            for i in range(LONGEST):
                suffixes[i, going] = code[begins[going] + i]
                going &= linked[begins + i]
            suffixes, counts = _sorted_suffixes(_pairs(suffixes), None)
            yield _suffix_batch(list(_parts(np.append(np.uint64(0), dictionary), suffixes, counts, 2, parts)))

    return stored(map_batches(docs, cut, SUFFIXES), "suffixes")


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(dictionary, codes, counts) of all suffixes in a part's rows."""
    words = [_unpack(x.as_py(), np.uint64) for x in table["words"]]
    dictionary = np.unique(np.concatenate([np.zeros(1, np.uint64), *words]))
    sizes = table["n_suffixes"].to_numpy()
    ends = np.cumsum(sizes)
    pairs = [np.empty(ends[-1], np.uint64) for _ in range(2)]
    for own, codes, begin, end in zip(words, table["codes"], ends - sizes, ends):
        places = np.searchsorted(dictionary, own).astype(np.uint32)
        for pair, part in zip(pairs, _pairs(places[_unpack(codes.as_py(), np.uint32).reshape(LONGEST, -1)])):
            pair[begin:end] = part
    return dictionary, *_sorted_suffixes(pairs, np.concatenate([_unpack(x.as_py(), np.int64) for x in table["counts"]]))


def extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Part the suffixes anew by one more word wherever a part has more than ``PART_SUFFIXES``."""
    for depth in range(3, LONGEST + 1):
        sizes = stored(suffixes.groupBy("part").agg(F.sum("n_suffixes").alias("size")), "part-sizes")
        large = sizes.where(F.col("size") > PART_SUFFIXES)
        if large.isEmpty():
            break

        def again(batches, depth=depth):
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    dictionary, codes, counts = _merged(pa.Table.from_batches([batch.slice(i, 1)]))
                    yield _suffix_batch(list(_parts(dictionary, codes, counts, depth, ceil(2 * row["size"] / PART_SUFFIXES))), row["part"], depth)

        parted = map_batches(suffixes.join(large, "part"), again, SUFFIXES)
        suffixes = stored(suffixes.join(large, "part", "left_anti").select(parted.columns).unionAll(parted), "suffixes")
    return suffixes


def count_phrases(suffixes: DataFrame, min_count: int) -> DataFrame:
    """(words, n) of every phrase of two or more words that occurs ``min_count`` times."""
    def count(table):
        dictionary, codes, counts = _merged(table)
        depth, found = table["depth"][0].as_py(), []
        changed = np.zeros(len(codes), bool)
        changed[:1] = True
        for length in range(1, LONGEST + 1):
            changed[1:] |= codes[1:, length - 1] != codes[:-1, length - 1]
            starts = np.flatnonzero(changed)
            total = np.add.reduceat(counts, starts) if len(starts) else counts
            # Phrases shorter than what the part shares may go on in other parts.
            kept = (codes[starts, length - 1] > 0) & ((total >= min_count) | (length < depth)) & (length > 1)
            phrases = dictionary[codes[starts[kept], :length]].view(np.int64)
            found.append(pa.table([pa.ListArray.from_arrays(pa.array(np.arange(len(phrases) + 1, dtype=np.int32) * length), pa.array(phrases.ravel())),
                                   pa.array(total[kept])], ["words", "n"]))
        return pa.concat_tables(found)

    ship_by_value(common, sys.modules[__name__])
    return (suffixes.groupBy("part").applyInArrow(count, "words array<long>, n long")
            .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def score_phrases(counts: DataFrame) -> DataFrame:
    """(words, a, l, r, score) of the phrases in ``counts`` that no longer one explains.

    ``counts`` has (words, n) of phrases and of single words. The score is that of the
    phrase's weakest cut in two: two million times its count over the parts' counts.
    """
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda at: F.slice("words", at, length))))
    within = phrases.where(size > 2).select(F.explode(inner).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    own = phrases.join(within, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < WITHIN * F.col("a")))
    cuts = own.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, size)})
    part = lambda side, name: counts.select(F.col("words").alias(side), F.col("n").alias(name))
    cuts = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    best = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("words", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends into pieces; a phrase
    is two to four successive words of a piece. ``a`` is its count, at least
    ``min_count``; ``l`` and ``r`` are those of the two parts of its weakest cut, ``n`` is
    the number of words in the language. A null language is ``und``; null and empty texts
    have no words. Repeated rows count as often as they occur. Ties go to the more
    frequent, then to the first by UTF-8 bytes. Only ``lang`` and ``text`` are read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    read = stored(count_words(docs), "words")
    words = stored(read.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "frequent-words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs = count_pairs(docs, frequent_filter(words), ceil((total + 1) / PART_SUFFIXES), min_count)
    n_suffixes = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    suffixes = extend_prefixes(suffix_parts(docs, frequent_filter(pairs), ceil(2 * (n_suffixes + 1) / PART_SUFFIXES)))
    phrases = stored(count_phrases(suffixes, min_count), "phrases")
    scored = score_phrases(phrases.unionAll(words.select(F.array("word").alias("words"), "n")))
    scored = scored.withColumn("word", F.col("words")[0]).join(words.select("word", "lang"), "word")
    order = [F.desc("score"), F.desc("a")]
    best = stored(scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top), "best-phrases")
    spelled = best.select("words", F.posexplode("words").alias("at", "word"))
    texts = read.join(spelled.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.min("text").alias("text"))
    spelled = spelled.join(texts, "word").groupBy("words").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "text")))["text"], " ").alias("phrase"))
    ranked = best.join(spelled, "words").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
    sizes = read.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of every language in the documents."""
    return mine_collocations(read_table(spark, root, "documents"))
