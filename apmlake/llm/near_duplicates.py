"""SimHash near-duplicates: documents whose fingerprints differ in few bits, in groups.

Candidates come from the pigeonring principle. Cut a fingerprint into a ring of
segments. If two fingerprints differ in at most d bits, then from some segment on
every chain of l segments differs in at most l * d / m bits in total (m: segments).
The first few segments of such a chain are equal, which is a join key; the longer
chains prune the joined pairs before their full distance is known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apmlake.llm.common import LOWER, map_batches, read_table, stored
from apmlake.llm.components import connected_components

SEGMENTS, SEGMENT_BITS = 8, 8
# Up to so many fingerprints with one key are compared in pairs; the links of larger
# groups are found by shared neighbours, which costs the same for each fingerprint.
PAIR_GROUP = 64
SHINGLE_SLICE = 200_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a lower-cased text's word shingles; zero without words."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLE_SLICE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + SHINGLE_SLICE], ends[at:at + SHINGLE_SLICE])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every row; null texts have no words."""
    lower = LOWER.tobytes()

    def hashed(batches):
        for batch in batches:
            prints = [fingerprint((text or "").encode().translate(lower), shingle_words)
                      for text in (x.as_py() for x in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), hashed, "doc_id long, fingerprint long")


def _rotated(value: Column, segments: Column) -> Column:
    """The fingerprint turned left by so many segments."""
    bits = segments * SEGMENT_BITS
    turned = F.call_function("shiftleft", value, bits).bitwiseOR(F.call_function("shiftrightunsigned", value, 64 - bits))
    return F.when(segments == 0, value).otherwise(turned)


def _first_bits(value: Column, segments: int) -> Column:
    return F.shiftrightunsigned(value, 64 - segments * SEGMENT_BITS) if segments < SEGMENTS else value


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``distance`` (0 to 2) bits.

    ``prints`` has distinct (node, fingerprint). The links connect all that are that
    close, directly or through others that are; not every close pair has its own link.
    """
    if distance not in (0, 1, 2):
        raise ValueError("distance must be 0, 1 or 2 bits")
    if distance == 0:
        return prints.limit(0).select(F.col("node").alias("a"), F.col("node").alias("b"))
    budget = [length * distance // SEGMENTS for length in range(SEGMENTS + 1)]
    equal = budget.index(1) - 1
    turned = prints.select("node", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("turn"), "fingerprint")
    turned = turned.withColumn("turned", _rotated(F.col("fingerprint"), F.col("turn")))
    turned = turned.withColumn("key", _first_bits(F.col("turned"), equal))
    sizes = stored(turned.groupBy("turn", "key").count().where("count > 1"), "fingerprint-keys")
    small = turned.join(sizes.where(F.col("count") <= PAIR_GROUP), ["turn", "key"])
    small = stored(small.select("turn", "key", "node", "turned"), "fingerprint-turns")
    other = small.select("turn", "key", F.col("node").alias("b"), F.col("turned").alias("other"))
    differ = F.col("turned").bitwiseXOR(F.col("other"))
    viable = F.col("node") < F.col("b")
    for length in range(equal + 1, SEGMENTS + 1):
        viable &= F.bit_count(_first_bits(differ, length)) <= budget[length]
    pairs = small.join(other, ["turn", "key"]).where(viable).select(F.col("node").alias("a"), "b")

    crowded = turned.join(sizes.where(F.col("count") > PAIR_GROUP), ["turn", "key"]).select("node", "fingerprint").distinct()
    near = crowded.select("node", F.explode(_shared_keys(distance)).alias("shared"))
    lowest = near.groupBy("shared").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.unionAll(near.join(lowest, "shared").where("node <> b").select(F.col("node").alias("a"), "b"))


def _shared_keys(distance: int) -> Column:
    """Values that two different fingerprints share exactly if they differ in at most ``distance`` bits.

    For two bits: the fingerprint itself and with any one bit flipped, as one flip from
    each side meets in the middle. For one bit: each bit's place and the rest of the bits.
    """
    value, bits = F.col("fingerprint"), F.sequence(F.lit(0), F.lit(63))
    one = lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    if distance == 1:
        return F.transform(bits, lambda bit: F.struct(bit.alias("bit"), value.bitwiseAND(F.bitwise_not(one(bit))).alias("rest")))
    flipped = F.transform(bits, lambda bit: F.struct(F.lit(0).alias("bit"), value.bitwiseXOR(one(bit)).alias("rest")))
    return F.concat(F.array(F.struct(F.lit(0).alias("bit"), value.alias("rest"))), flipped)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint long, component_id): component_id is the smallest doc_id in the group.

    Documents link when their fingerprints differ in at most ``distance`` bits, and a
    group holds all that links reach. Documents without words (null, empty) share
    fingerprint zero and so one group. Equal texts count as one fingerprint however
    often they occur. Only ``doc_id`` and ``text`` are read.
    """
    prints = stored(simhash(docs, shingle_words), "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    groups = connected_components(close_pairs(nodes, distance))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(stored(named, "fingerprint-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with all columns.

    The documents meet the ids to drop in a merge join at every size, so that the work
    grows in step with the texts.
    """
    groups = near_duplicate_groups(docs, shingle_words, distance)
    extra = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "repeated-documents")
    return docs.join(extra.hint("merge"), "doc_id", "left_anti").select(docs.columns)
