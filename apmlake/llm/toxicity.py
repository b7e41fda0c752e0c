"""Toxicity: a chain of linear models over character pieces of a document's words.

Each label is a link of the chain. Its model sees the text and the probabilities of
all earlier labels. While a later model is fitted, those come from models that
haven't seen the document (out-of-fold), as they will for new documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from apmlake.llm.common import ALPHANUMERIC, BASE, BYTE_CODES, LOWER, map_batches, read_table, stored, text_slices

LABELS = ("quality", "toxic")
# Models are fitted on at most so many labelled documents, the first by a hash of their ids.
MAX_TRAINING_DOCS = 20_000
# A feature is a piece of this many bytes, word borders included, in one of 2^20 buckets.
PIECE_BYTES = 5
BUCKETS = 1 << 20
# A label's model uses the pieces that tell it best, if enough documents have them.
PIECES_PER_LABEL = 512
MIN_DOCS = 8
FOLDS = 4
STEPS, PENALTY = 120, 1e-5


def piece_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the piece that starts at each byte; other bytes than letters and digits count as one."""
    data = LOWER[data]
    codes = BYTE_CODES[np.where(ALPHANUMERIC[data], data, 32)]
    padded = np.concatenate([codes, np.full(PIECE_BYTES - 1, BYTE_CODES[32])])
    value = np.zeros(len(data), np.uint64)
    for i in range(PIECE_BYTES):
        value = value * BASE + padded[i:i + len(data)]
    return (value >> np.uint64(40)).astype(np.int64) % BUCKETS


def document_features(column: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) for every row's distinct pieces whose bucket has a place (0 or more)."""
    found = []
    for row, end, data, offsets in text_slices(column):
        place = places[piece_buckets(data)]
        at = np.flatnonzero(place >= 0)
        owner = np.searchsorted(offsets, at, "right") - 1 + row
        found.append(np.unique(owner * np.int64(BUCKETS) + place[at]))
    pairs = np.concatenate([np.zeros(0, np.int64), *found])
    return pairs // BUCKETS, pairs % BUCKETS


def feature_matrix(rows: np.ndarray, features: np.ndarray, count: int, size: int) -> np.ndarray:
    """Which document has which piece, each document scaled to length one.

    The scaling keeps a long text from being toxic by its length alone.
    """
    matrix = np.zeros((count, size), np.float32)
    matrix[rows, features] = 1
    return matrix / np.sqrt(np.maximum(1, matrix.sum(axis=1, keepdims=True)))


def fit_linear(inputs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last weight is the constant."""
    inputs = np.column_stack([inputs, np.ones(len(target), np.float32)])
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    rate = np.float32(4 / max(1.0, (inputs ** 2).sum(axis=1).max(initial=0)))
    for step in range(STEPS):
        error = (1 / (1 + np.exp(-(inputs @ ahead))) - target) / max(1, len(target))
        after = ahead - rate * (error.astype(np.float32) @ inputs + np.float32(PENALTY) * ahead)
        ahead = after + np.float32(step / (step + 3)) * (after - weights)
        weights = after
    return weights


def link_probability(model: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(inputs @ model[:-1] + model[-1])))


@dataclass
class Chain:
    """One linear model per label; later ones also take the earlier labels' probabilities."""

    labels: tuple[str, ...]
    places: np.ndarray
    size: int
    models: list[np.ndarray]

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Each row's probability of each label."""
        rows, features = document_features(column, self.places)
        out = []
        for start in range(0, len(column), 1000):
            a, b = np.searchsorted(rows, [start, start + 1000])
            inputs = feature_matrix(rows[a:b] - start, features[a:b], min(1000, len(column) - start), self.size)
            for model in self.models:
                inputs = np.column_stack([inputs, link_probability(model, inputs)])
            out.append(inputs[:, self.size:])
        return np.concatenate([np.zeros((0, len(self.models))), *out])


def fit_chain(docs: DataFrame, labelled: DataFrame, labels: tuple[str, ...] = LABELS,
              max_docs: int = MAX_TRAINING_DOCS) -> Chain:
    """Fit the chain on documents that have a 0/1 value for every label.

    At most ``max_docs`` of them are used. Rows with a null label are left out. A label
    with no document of one kind gets a constant probability.
    """
    complete = labelled.where(" and ".join(f"`{x}` in (0, 1)" for x in labels)).dropDuplicates(["doc_id"])
    chosen = complete.select("doc_id", *labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")

    def count_pieces(batches):
        counts = np.zeros((1 + len(labels), BUCKETS), np.int32)
        for batch in batches:
            rows, pieces = document_features(batch.column("text"), np.arange(BUCKETS))
            counts[0] += np.bincount(pieces, minlength=BUCKETS).astype(np.int32)
            for total, label in zip(counts[1:], labels):
                marked = batch.column(label).to_numpy().astype(bool)
                total += np.bincount(pieces[marked[rows]], minlength=BUCKETS).astype(np.int32)
        seen = np.flatnonzero(counts[0])
        for at in range(0, len(seen), 50_000):
            part = seen[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(x[part].astype(np.int64)) for x in counts)],
                                             ["piece", "n", *(f"n_{i}" for i in range(len(labels)))])

    names = [f"n_{i}" for i in range(len(labels))]
    counted = map_batches(sample, count_pieces, ", ".join(f"{x} long" for x in ["piece", "n", *names]))
    counted = stored(counted.groupBy("piece").agg(*(F.sum(x).alias(x) for x in ["n", *names])).where(F.col("n") >= MIN_DOCS), "pieces-by-label")
    totals = sample.agg(F.count("*"), *(F.coalesce(F.sum(x), F.lit(0)) for x in labels)).first()
    kept: set[int] = set()
    for name, marked in zip(names, totals[1:]):
        # How far a piece's documents are from the usual share of the label, in standard deviations.
        share = marked / max(1, totals[0])
        surprise = F.abs(F.col(name) - share * F.col("n")) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
        kept |= {x.piece for x in counted.orderBy(surprise.desc(), "piece").limit(PIECES_PER_LABEL).select("piece").collect()}
    places = np.full(BUCKETS, -1, np.int32)
    places[sorted(kept)] = np.arange(len(kept))

    def list_features(batches):
        for batch in batches:
            rows, features = document_features(batch.column("text"), places)
            borders = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(batch.column(x).cast(pa.float64()) for x in labels),
                pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(features)),
            ], ["doc_id", *(f"label_{i}" for i in range(len(labels))), "features"])

    schema = "doc_id long, " + "".join(f"label_{i} double, " for i in range(len(labels))) + "features array<long>"
    table = map_batches(sample, list_features, schema).toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["features"]).to_numpy()
    rows = pc.list_parent_indices(table["features"].combine_chunks()).to_numpy()
    targets = [table[f"label_{i}"].to_numpy() for i in range(len(labels))]
    return Chain(tuple(labels), places, len(kept), fit_links(rows, features, targets, len(kept)))


def fit_links(rows: np.ndarray, features: np.ndarray, targets: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Fit each label's model in turn; earlier labels enter with out-of-fold probabilities."""
    count = len(targets[0])
    fold, models = np.arange(count) % FOLDS, []
    inputs = feature_matrix(rows, features, count, size)
    for target in targets:
        share = target.mean() if count else 0.0
        own = np.full(count, share)
        if 0 < share < 1:
            for k in range(FOLDS):
                own[fold == k] = link_probability(fit_linear(inputs[fold != k], target[fold != k]), inputs[fold == k])
            models.append(fit_linear(inputs, target))
        else:
            # Only one kind of document: a constant near 0 or 1.
            models.append(np.append(np.zeros(inputs.shape[1]), 20 * share - 10))
        inputs = np.column_stack([inputs, own.astype(np.float32)])
    return models


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` and the probability of each label in ``probabilities``.

    Null and empty texts have no pieces and get the constant part of each model.
    Only ``text`` is read, so other columns may have any name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)
    rows = docs.select(F.struct("*").alias("row"))

    def score(batches):
        for batch in batches:
            values = sent.value.probabilities(pc.struct_field(batch.column("row"), "text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists.cast(pa.list_(pa.float64()))], ["row", "probabilities"])

    schema = StructType([rows.schema["row"], StructField("probabilities", ArrayType(DoubleType()))])
    return map_batches(rows, score, schema)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each label for every document, and whether it counts as toxic."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = classify(docs, fit_chain(docs, read_table(spark, root, "labels")))
    columns = [F.col("probabilities")[i].alias(f"p_{x}") for i, x in enumerate(LABELS)]
    return scored.select("row.doc_id", *columns, is_toxic().alias("toxic"))


def is_toxic() -> F.Column:
    return F.col("probabilities")[LABELS.index("toxic")] >= 0.5


def drop_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents that don't count as toxic, with all their columns unchanged."""
    return classify(docs, fit_chain(docs, labelled)).where(~is_toxic()).select("row.*")
