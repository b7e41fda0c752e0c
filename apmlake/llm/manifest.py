"""Merkle manifest of a document table: one hash for all of it, and a proof for each document.

Every language has a binary tree over its documents in the order of their ids, and the
languages' roots have one above them. A document's place in its tree is its rank among
the language's ids. The ids are merged into bitmaps of 64, and a directory of several
levels counts the bits before each bitmap, so a rank is a lookup and a count of bits, and
no language is ever sorted. Places then are the keys of arrays of consecutive nodes: each
array gives its part of the tree at once, and its top node is one node of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apmlake.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Each array of nodes covers so many levels of a tree.
ARRAY_LEVELS = 8
# One level of the directory counts over 2^15 entries of the level below.
DIRECTORY_BITS = 15


def leaf_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row's values, each after its length, so that different rows never read alike."""
    parts = []
    for name in fields:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _leaves(docs: DataFrame) -> DataFrame:
    """(tree, doc_id, leaf) of every row; a tree is a language, the empty text stands for null."""
    return docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id", leaf_hash().alias("leaf"))


def count_before(table: DataFrame, bits: int) -> DataFrame:
    """(tree, at, before): the sum of ``n`` over a tree's entries below ``at``, which has so many bits.

    A running count goes over one block of entries; the blocks' own counts come from the
    next level of the directory.
    """
    blocks = table.withColumn("block", F.shiftright("at", DIRECTORY_BITS))
    inside = Window.partitionBy("tree", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = blocks.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    if bits <= DIRECTORY_BITS:
        # Two blocks at most are left: ids below zero, and the others.
        whole = Window.partitionBy("tree").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        return table.select("tree", "at", F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("before"))
    above = stored(blocks.groupBy("tree", F.col("block").alias("at")).agg(F.sum("n").alias("n")), "id-directory")
    above = count_before(above, bits - DIRECTORY_BITS).select("tree", F.col("at").alias("block"), F.col("before").alias("earlier"))
    return counted.join(above, ["tree", "block"]).select("tree", "at", (F.col("before") + F.col("earlier")).alias("before"))


def places(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with their ``place`` in their tree (from 0), and (tree, n): each tree's number of leaves.

    ``leaves`` has every id once in a tree, and none that is null.
    """
    bit = F.col("doc_id").bitwiseAND(63).cast("int")
    from_bit = F.call_function("shiftleft", F.lit(-1).cast("long"), bit)
    own = leaves.withColumn("at", F.shiftright("doc_id", 6))
    bitmaps = stored(own.groupBy("tree", "at").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")), "id-bitmaps").withColumn("n", F.bit_count("bits").cast("long"))
    directory = bitmaps.select("tree", "at", "bits").join(count_before(bitmaps.select("tree", "at", "n"), 58), ["tree", "at"])
    place = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(from_bit)))
    placed = own.join(directory, ["tree", "at"]).select("tree", "doc_id", "leaf", place.alias("place"))
    return placed, bitmaps.groupBy("tree").agg(F.sum("n").alias("n"))


def _parents(nodes: Column) -> Column:
    """The hashes of each two consecutive nodes; an odd last one is hashed alone."""
    pairs = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256))


def tree_proofs(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """(tree, place, name, node, top, siblings): what leads from every node of the lowest level to its tree's top.

    ``nodes`` has (tree, place, name, node), where name is any number, and ``sizes``
    (tree, n). ``siblings`` holds one hash (32 bytes) a level from the bottom up, null
    where a node stands alone.
    """
    heights = stored(sizes.select("tree", F.ceil(F.log2("n")).cast("int").alias("height")), "tree-heights")
    highest, rounds = heights.agg(F.max("height")).first()[0] or 0, []
    for done in range(0, max(highest, 1), ARRAY_LEVELS):
        slots = F.sort_array(F.collect_list(F.struct("place", "name", "node")))
        arrays = nodes.groupBy("tree", F.shiftright("place", ARRAY_LEVELS).alias("array")).agg(
            slots["name"].alias("names"), slots["node"].alias("nodes"))
        steps = F.filter(F.sequence(F.lit(1), F.lit(ARRAY_LEVELS)), lambda i: i <= F.col("height") - done)
        levels = F.aggregate(steps, F.array("nodes"), lambda rows, _: F.concat(rows, F.array(_parents(F.element_at(rows, -1)))))
        arrays = stored(arrays.join(heights, "tree").select("tree", "array", "names", levels.alias("levels")), "tree-arrays")
        rounds.append(arrays)
        nodes = arrays.select("tree", F.col("array").alias("place"), F.lit(0).cast("long").alias("name"), F.element_at("levels", -1)[0].alias("node"))
    above = nodes.select("tree", F.col("place").alias("array"), F.col("node").alias("top"), F.array().cast("array<binary>").alias("above"))
    for arrays in reversed(rounds):
        beside = lambda i: F.transform(F.slice("levels", 1, F.size("levels") - 1), lambda row, level: F.unhex(
            F.get(row, F.call_function("shiftright", i, level).bitwiseXOR(F.lit(1)))))
        own = F.transform("names", lambda name, i: F.struct(
            (F.call_function("shiftleft", F.col("array"), F.lit(ARRAY_LEVELS)) + i).alias("place"), name.alias("name"),
            F.get(F.col("levels")[0], i).alias("node"), F.concat(beside(i), "above").alias("siblings")))
        found = arrays.join(above, ["tree", "array"]).select("tree", "top", F.inline(own))
        above = found.select("tree", F.col("place").alias("array"), "top", F.col("siblings").alias("above"))
    return found


def fold(node: Column, place: Column, siblings: Column) -> Column:
    """The top hash that a node and its siblings lead to."""
    steps = F.transform(siblings, lambda x, level: F.struct(
        F.lower(F.hex(x)).alias("beside"), (F.call_function("shiftright", place, level).bitwiseAND(F.lit(1)) == 1).alias("right")))
    return F.aggregate(steps, node, lambda below, step: F.sha2(
        F.when(step["beside"].isNull(), below).when(step["right"], F.concat(step["beside"], below))
        .otherwise(F.concat(below, step["beside"])), 256))


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """One row per language and id: tree, doc_id, leaf, place, siblings, subroot, and the same from subroot to root
    (subroot_place, subroot_siblings, root).

    A manifest names one record per language and id. Equal rows are one record; of
    different ones with the same id the least leaf hash stands in the tree, and
    ``verify_documents`` rejects the others, as it does rows without an id. Null values
    are part of the hash and differ from empty ones; null is a language of its own. An
    empty table has an empty manifest. Columns beside ``FIELDS`` are not read.
    """
    leaves = _leaves(docs).where("doc_id is not null").groupBy("tree", "doc_id").agg(F.min("leaf").alias("leaf"))
    placed, sizes = places(stored(leaves, "leaves"))
    proofs = tree_proofs(placed.select("tree", "place", F.col("doc_id").alias("name"), F.col("leaf").alias("node")), sizes)
    # One row per language: few enough to be numbered in one task.
    tops = stored(proofs.where("place = 0").select("tree", F.col("top").alias("node")), "subroots")
    tops = stored(tops.withColumn("place", F.row_number().over(Window.orderBy("tree")).cast("long") - 1), "ordered-subroots")
    nodes = tops.select(F.lit("").alias("tree"), "place", F.col("place").alias("name"), "node")
    roots = tree_proofs(nodes, nodes.groupBy("tree").agg(F.count("*").alias("n"))).select(
        F.col("place").alias("subroot_place"), F.col("top").alias("root"), F.col("siblings").alias("subroot_siblings"))
    roots = tops.select("tree", F.col("place").alias("subroot_place")).join(roots, "subroot_place")
    return proofs.join(roots, "tree").select("tree", F.col("name").alias("doc_id"), F.col("node").alias("leaf"), "place", "siblings",
                                             F.col("top").alias("subroot"), "subroot_place", "subroot_siblings", "root")


def verify_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check every row of ``docs`` against a manifest: the manifest's columns, ``folded_root`` and ``verified``.

    ``folded_root`` is the root that the row's own hash leads to; the row is verified if
    that is the manifest's. Rows that the manifest doesn't name have nulls and aren't.
    """
    rows = _leaves(docs).withColumnRenamed("leaf", "own_leaf")
    found = rows.join(manifest, ["tree", "doc_id"], "left")
    subroot = fold(F.col("own_leaf"), F.col("place"), F.col("siblings"))
    checked = found.withColumn("folded_root", fold(subroot, F.col("subroot_place"), F.col("subroot_siblings")))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("own_leaf")


def proof_hash() -> Column:
    """SHA-256 of all siblings on the way from a manifest's document to the root."""
    siblings = F.concat("siblings", "subroot_siblings")
    return F.sha2(F.array_join(F.transform(siblings, lambda x: F.lower(F.hex(x))), ""), 256)
