"""Manifests against a plain recursive tree, and what tampered, repeated and odd rows give."""

from __future__ import annotations

import hashlib

import pytest

from apmlake.llm import manifest as mf

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [row[0], row[3], row[2], row[4], row[1]]
    return sha(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and each node's siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += nodes[i ^ 1:(i ^ 1) + 1]
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def plain_manifest(rows) -> dict:
    trees = {}
    for row in rows:
        trees.setdefault(row[2], {})[row[0]] = plain_leaf(row)
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {lang: plain_tree([trees[lang][i] for i in sorted(trees[lang])]) for lang in order}
    root, upper = plain_tree([tops[lang][0] for lang in order])
    return {(lang, i): (trees[lang][i], tops[lang][0], root, sha(*path, *upper[at]))
            for at, lang in enumerate(order) for i, path in zip(sorted(trees[lang]), tops[lang][1])}


@pytest.mark.parametrize("n, array_levels", [(1, 8), (2, 8), (700, 8), (301, 2), (65, 3)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, n, array_levels):
    monkeypatch.setattr(mf, "ARRAY_LEVELS", array_levels)
    langs = ["en", None, "", "é", "en", "en"]
    ids = [i * i * 7919 - 40_000_000 * (i % 3) for i in range(n - 1)] + [2**62]
    rows = [(i, f"text {i}" * (i % 5) or None, langs[k % 6], "s", i % 9, "x") for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mf.dataset_manifest(docs).select("tree", "doc_id", "leaf", "subroot", "root", mf.proof_hash()).collect()
    assert {(t[1:] if t else None, i): tuple(rest) for t, i, *rest in found} == plain_manifest(rows)


def test_changed_rows_are_rejected(spark):
    rows = [(i, f"document {i}", "en" if i % 3 else "fr", None, i, "x") for i in range(40)]
    manifest = mf.dataset_manifest(spark.createDataFrame(rows, SCHEMA))
    # Made-up tampering: one text, one missing value and one language differ; one id is new.
    changed = [(*r[:1], "Document 7", *r[2:]) if r[0] == 7 else (*r[:3], "", *r[4:]) if r[0] == 8 else
               (*r[:2], "de", *r[3:]) if r[0] == 9 else r for r in rows] + [(99, "new", "en", None, 1, "x")]
    checked = mf.verify_documents(spark.createDataFrame(changed, SCHEMA), manifest)
    assert {r["doc_id"] for r in checked.where("not verified").collect()} == {7, 8, 9, 99}
    assert checked.count() == 41


def test_repeated_null_and_missing_ids(spark):
    one, other = (1, "one", "en", None, 3, "x"), (1, "other", "en", None, 5, "x")
    docs = spark.createDataFrame([one, one, other, (2, None, None, None, None, None), (None, "no id", "en", None, 1, "x")], SCHEMA)
    checked = mf.verify_documents(docs, mf.dataset_manifest(docs)).collect()
    least = min(plain_leaf(one), plain_leaf(other))
    assert len(checked) == 5 and sum(r["verified"] for r in checked) == (3 if least == plain_leaf(one) else 2)
    assert {r["leaf"] for r in checked if r["doc_id"] == 1} == {least}
    assert mf.verify_documents(docs.limit(0), mf.dataset_manifest(docs.limit(0))).count() == 0
