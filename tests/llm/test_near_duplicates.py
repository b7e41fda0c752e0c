"""Near-duplicate groups against pairwise comparison."""

import random
import re

import pytest
import xxhash

from apmlake.llm import near_duplicates
from apmlake.llm.components import connected_components
from apmlake.llm.near_duplicates import close_pairs, keep_one_of_each_group, near_duplicate_groups


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    """Smallest reachable id by trying every pair."""
    group = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a, x in values.items():
            for b, y in values.items():
                if (x ^ y).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    out = {}
    for i in range(60):
        words = [draw.choice("alpha Beta gamma, délta eps ilon zeta".split(" ")) + str(draw.randint(0, 40)) for _ in range(draw.randint(1, 400))]
        out[i] = " ".join(words)
        if i % 3 == 0:
            words[len(words) // 2] = "changed"
            out[100 + i] = "\n".join(words)
            out[200 + i] = out[i].upper() if out[i].isascii() else out[i]
    return out | {300: None, 301: "", 302: " \t\n", 303: "one", 304: "One", 305: "two words"}


def test_groups_match_pairwise(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("fingerprint", near_duplicates.F.lit(1))
    found = {x.doc_id: x for x in near_duplicate_groups(docs).collect()}
    values = {k: plain_fingerprint(v) for k, v in texts.items()}
    assert {k: x.fingerprint % 2**64 for k, x in found.items()} == values
    assert {k: x.component_id for k, x in found.items()} == plain_groups(values, 2)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == set(plain_groups(values, 2).values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("pair_group", [2, 64])
def test_crowded_keys_lose_no_link(spark, monkeypatch, distance, pair_group):
    monkeypatch.setattr(near_duplicates, "PAIR_GROUP", pair_group)
    draw = random.Random(distance)
    values = {}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(12):
            value = centre
            for _ in range(draw.randint(0, 4)):
                value ^= 1 << draw.randrange(64)
            if value not in values.values():
                values[len(values)] = value
    signed = [(k, v - 2**64 if v >= 2**63 else v) for k, v in values.items()]
    links = close_pairs(spark.createDataFrame(signed, "node long, fingerprint long"), distance)
    assert all(1 <= (values[x.a] ^ values[x.b]).bit_count() for x in links.collect())
    found = {x.node: x.component for x in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in values} == plain_groups(values, distance)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(7, 7), (500, 400), (400, 500), (None, 3)], "a long, b long")
    found = {x.node: x.component for x in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}
    assert connected_components(links.limit(0)).count() == 0
