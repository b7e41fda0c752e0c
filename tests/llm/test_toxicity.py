"""Toxicity chain: accuracy on documents it hasn't seen, and odd input. All texts are made up."""

import random

from pyspark.sql import functions as F

from apmlake.llm.toxicity import classify, drop_toxic, fit_chain, is_toxic


def made_up(count, seed):
    draw = random.Random(seed)
    docs, labels = [], []
    for i in range(count):
        words = [draw.choice("river stone cloud table window garden paper light".split()) + draw.choice(["", "s", "ly"]) for _ in range(draw.randint(5, 80))]
        toxic, junk = draw.random() < 0.3, draw.random() < 0.3
        if toxic:
            words[draw.randrange(len(words))] = "grumbl" + draw.choice(["er", "ing", "ish"])
        if junk:
            words = [w + "%%%" for w in words] + ["zzzzz"]
        docs.append((i + 1000 * seed, " ".join(words)))
        labels.append((i + 1000 * seed, int(not junk), int(toxic)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = made_up(700, 1)
    labels += [(1000, None, 1), (1001, 1, None), (labels[5]), (None, 1, 1)]
    docs += [(5000, None), (5001, "")]
    new, truth = made_up(300, 2)
    schema, label_schema = "doc_id long, text string", "doc_id long, quality int, toxic int"
    chain = fit_chain(spark.createDataFrame(docs, schema), spark.createDataFrame(labels, label_schema))
    scored = classify(spark.createDataFrame(new + [(1, None), (2, "")], schema), chain).select("row.doc_id", "probabilities").collect()
    found = {x.doc_id: x.probabilities for x in scored}
    assert len(found) == 302
    for column in (1, 2):
        right = sum((found[x[0]][column - 1] >= 0.5) == x[column] for x in truth)
        assert right >= 0.97 * len(truth)


def test_rejected_documents_go_and_columns_stay(spark):
    docs, labels = made_up(500, 3)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("probabilities", F.lit("x"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = drop_toxic(table, marks)
    assert kept.columns == table.columns
    toxic = {x[0] for x in labels if x[2]}
    ids = {x.doc_id for x in kept.collect()}
    assert len(ids & toxic) <= 5 and len(ids - toxic) >= 0.98 * (500 - len(toxic))


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert classify(docs, fit_chain(docs, none)).where(~is_toxic()).count() == 2
    only = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert drop_toxic(docs, only).count() == 2
    assert drop_toxic(docs.limit(0), only).count() == 0
