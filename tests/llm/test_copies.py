"""Exact and near copies against plain comparisons of every pair."""

import random
import re

import pytest
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.exact import drop_copies, exact_groups
from flightlens.llm.near import drop_near_copies, least_matches, near_groups

SCHEMA = "doc_id long, text string, kept boolean, label string"


def made_up_texts() -> list[tuple]:
    """Invented texts: near and exact copies, odd white space, short, long, empty and null ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    texts = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice([3, 60, 60, 900]))]
        texts.append(" ".join(words))
        for changes in (0, 1, 2, 4, 9):
            changed = list(words)
            for _ in range(changes):
                changed[rng.randrange(len(changed))] = word()
            texts.append(" ".join(changed))
    texts += [None, "", " ", "\t\n", "one", "one", "One.", "a\x0b\x0cb", "a b", "!!", "??", "x" * 30_000, "x" * 30_001]
    return [(i, t, True, "clash") for i, t in enumerate(texts)]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("key", [None, lambda chunk: F.length(chunk).cast("long")], ids=["hash", "colliding keys"])
def test_exact_groups(spark, key):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in (exact_groups(docs, key) if key else exact_groups(docs)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        same = [j for j, other, *_ in rows if normal(other) == normal(text)]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(same), len(same), i == min(same))


def test_drop_copies_keeps_columns_and_one_row(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    firsts = {}
    for i, text, *_ in rows:
        firsts.setdefault(normal(text), i)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(firsts.values())


def shingle_set(text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words) or text or ""}


def test_near_groups_lose_no_link(spark):
    rows = made_up_texts()
    sets = {i: shingle_set(t) for i, t, *_ in rows}
    near = {(i, j) for i in sets for j in sets if i != j and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8}
    got = {r["doc_id"]: r for r in near_groups(spark.createDataFrame(rows + [(None, "one", True, "")], SCHEMA)).collect()}
    assert len(near) > 60 and len(got) == len(rows) + 1 and got[None]["class_id"] is None
    for i in sets:
        reached = {i}
        while more := {b for a, b in near if a in reached} - reached:
            reached |= more
        assert got[i]["links"] == sum(a == i for a, _ in near)
        assert got[i]["class_id"] == min(reached)
    kept = drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"] for r in kept.collect()} == {r["class_id"] for r in got.values()} - {None}


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("flightlens.llm.near.BLOCK", 4)
    words = [f"w{k}" for k in range(100)]
    rows = [(i, " ".join(words[:50] + [f"new{i}"] + words[50:])) for i in range(30)]
    got = near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["links"]) for r in got} == {(0, 29)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_groups(docs).count() == near_groups(docs).count() == drop_copies(docs).count() == drop_near_copies(docs).count() == 0


def test_least_matches_keeps_pairs_at_the_threshold():
    bounds = least_matches(0.8, 1e-6)
    assert bounds[16] < 8 and 100 < bounds[160] < 120


def test_components_are_those_of_a_plain_search(spark):
    rng = random.Random(2)
    edges = [(k, k + 1) for k in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)] + [(7, 7), (None, 3)]
    parent = {}
    for a, b in edges:
        if a is not None and a != b:
            for n in (a, b):
                parent.setdefault(n, n)
            low, high = sorted((parent[a], parent[b]))
            parent = {n: low if p == high else p for n, p in parent.items()}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in got} == set(parent.items()) and len(got) == len(parent)
