"""Revisits, URL verdicts, personal data and vector search on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from flightlens.llm import neighbours, personal, revisits, tagger, urls

RECORDS = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>, page string"


def test_revisits_match_a_plain_search(spark):
    rng = random.Random(4)
    when = lambda h: dt.datetime(2020, 1, 1) + dt.timedelta(hours=h)
    rows = [(i, rng.choice(["http://A.org", "https://a.org:443/#x", "http://b.org/q?x=1", "http://b.org/q"]), when(rng.randrange(0, 4000, 50)),
             rng.choice([200, 304, 304, 404]), [("ETag", rng.choice(["1", "2"])), ("Content-Type", f"t{i}"), ("Date", str(i))], "clash") for i in range(300)]
    got = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, RECORDS)).collect()}
    page = lambda url: {"http://A.org": 1, "https://a.org:443/#x": 1, "http://b.org/q?x=1": 2}.get(url, 3)
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    for i, url, at, status, headers, _ in rows:
        if status == 304:
            older = max((r for r in rows if r[3] == 200 and page(r[1]) == page(url) and r[2] < at), key=lambda r: (r[2], r[0]), default=None)
            outcome = "no response" if not older else "resolved" if older[4][0] == headers[0] else "changed"
            assert got[i]["outcome"] == outcome and got[i]["refers_to"] == (older[0] if outcome == "resolved" else None)
            if outcome == "resolved":
                assert {h["name"]: h["value"] for h in got[i]["headers"]} == {"ETag": headers[0][1], "Content-Type": f"t{older[0]}", "Date": str(i)}


def test_revisits_odd_rows(spark):
    at = dt.datetime(2020, 1, 1)
    rows = [(1, "u.org", at, 200, None, ""), (2, "u.org", at + dt.timedelta(1), 304, None, ""), (3, None, at, 304, None, ""), (4, "u.org", None, 304, None, ""),
            (5, "u.org", at, 304, [("ETag", None)], ""), (2, "u.org", at + dt.timedelta(1), 304, None, "")]
    got = revisits.resolve_revisits(spark.createDataFrame(rows, RECORDS)).collect()
    assert sorted((r["record_id"], r["outcome"]) for r in got) == [(2, "resolved"), (2, "resolved"), (5, "no response")]


def test_url_rules_and_words(spark):
    pages = [(1, "http://WWW.Example.com/en/1#x"), (2, "http://m.example.com/en/1"), (3, "x://example.com/de"), (4, "http://example.com"), (5, None), (6, "no url"),
             (7, "http://notexample.com/en/1"), (8, "http://cheappills.shop/a"), (9, "http://goodnews.shop/a")]
    pages += [(100 + i, f"http://cheappills{i}.net/fr/{i}") for i in range(5)] + [(200 + i, f"http://goodnews{i}.com/{i}") for i in range(5)]
    texts = spark.createDataFrame([("cheap pills <b>good</b> news " * 9,), (None,)], "text string")
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, word string")
    got = {r["page_id"]: r for r in urls.judge_urls(frame, urls.RULES, texts).collect()}
    assert len(got) == len(pages)
    assert [(got[i]["rule"], got[i]["verdict"]) for i in (1, 2, 3, 7)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("com/", "allow")]
    assert (got[4]["host"], got[4]["path"], got[4]["rule"]) == ("example.com", "", None)
    assert (got[5]["host"], got[5]["path"]) == (got[6]["host"], got[6]["path"]) == ("", "")
    assert got[8]["verdict"] == "block" and got[9]["verdict"] == "allow"
    assert urls.judge_urls(frame.limit(0), urls.RULES, texts).count() == 0


def test_best_split():
    uses = {"the": 50, "rapist": 1, "therapist": 5, "finder": 9, "a": 90}
    assert urls.best_split("therapistfinder", uses, 155) == ["therapist", "finder"]
    assert urls.best_split("qqthe", uses, 155) == ["qq", "the"]


def test_tagger_gradient():
    rng = np.random.default_rng(0)
    params = {name: value.astype(float) for name, value in tagger.new_params(5, 3, hidden=4).items()}
    x, y = rng.integers(0, 5, (7, 2)), rng.integers(0, 3, (7, 2))
    _, gradient = tagger.loss_and_gradient(params, x, y)
    for name, value in params.items():
        at = tuple(rng.integers(0, n) for n in value.shape)
        losses = []
        for step in (0.01, -0.01):
            moved = {n: v.copy() for n, v in params.items()}
            moved[name][at] += step
            losses.append(tagger.loss_and_gradient(moved, x, y)[0])
        assert abs((losses[0] - losses[1]) / 0.02 - gradient[name][at]) < 0.01


def test_personal_data(spark):
    """All addresses and numbers are made up; card numbers differ in whether their check digit is right."""
    rng = random.Random(6)

    def card() -> str:
        head = "".join(rng.choice("0123456789") for _ in range(15))
        return next(head + d for d in "0123456789" if personal.passes_luhn(head + d))

    filler = lambda: " ".join(rng.choice("we paid some words for this and then left town".split()) for _ in range(rng.randint(2, 20)))
    texts = []
    for i in range(400):
        items = [card(), f"x{i}@mail.example.org", f"+1 (555) 555-{i:04d}", f"10.0.{i % 256}.7"]
        rng.shuffle(items)
        texts.append(" ".join(part for item in items for part in (filler(), item)) + " " + filler())
    wrong = str(card())
    wrong = wrong[:-1] + str((int(wrong[-1]) + 1) % 10)
    rows = [*enumerate(texts), (1000, None), (1001, ""), (1002, "a" * 50_000 + "@"), (1003, "1" * 50_000), (1004, f"Some words {wrong} and more"), (1005, "Version 4.0 of 1999"),
            (1006, f"Call +1 (555) 555-0199 {card()} or {card()} 10.0.0.9 now")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    params = personal.fit_tagger(personal.pattern_labels(frame.where("doc_id < 400")))
    got = {r["doc_id"]: r for r in personal.find_personal(frame, params).collect()}
    for i, text in enumerate(texts):
        assert sorted(s["kind"] for s in got[i]["base"]) == ["card", "email", "ip", "phone"]
        assert [text[s["start"]] for s in got[i]["base"] if s["kind"] == "email"] == ["x"]
    assert [len(got[i]["spans"]) for i in (1000, 1001, 1002, 1003, 1004, 1005)] == [0] * 6
    # The patterns take a phone number and the card behind it for one long number.
    assert [s["kind"] for s in got[1006]["base"]] == ["ip"]
    assert [(s["kind"], s["start"], s["end"]) for s in got[1006]["spans"]] == [("phone", 5, 22), ("card", 23, 39), ("card", 43, 59), ("ip", 60, 68)]
    assert personal.fit_tagger(personal.pattern_labels(frame.where("doc_id = 1005"))) is None
    assert personal.find_personal(frame.limit(0), None).count() == 0


@pytest.mark.parametrize("block", [neighbours.BLOCK, 40])
def test_nearest_vectors_reach_the_recall(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 32))
    data = (centres[rng.integers(0, 8, 3000)] + rng.normal(size=(3000, 32)) * 0.7) * rng.uniform(0.5, 2, (3000, 1))
    data[5] = data[6]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)]
    rows += [(5000, None, ""), (5020, [0.0] * 32, ""), (5040, [float("nan")] * 32, ""), (5060, [None] * 32, ""), (5080, [1.0], ""), (0, data[0].tolist(), "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), 10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, ranks in got.items():
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len({r["vec_id"] for r in ranks.values()} & set(np.argsort(-scores, kind="stable")[:10].tolist()))
        assert sorted(ranks) == list(range(1, 11))
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in ranks.values())
    assert hits / (10 * len(got)) >= 0.9
    few = neighbours.nearest(frame.where("vec_id < 4"), frame.where("vec_id = 0"), 10)
    assert few.count() == 3 and neighbours.nearest(frame.limit(0), frame, 10).count() == 0


def test_equal_vectors_are_ranked_by_id(spark):
    vectors = [(i, [1.0, 2.0, 0.1 * (i % 2)]) for i in range(100)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, frame.where("vec_id in (0, 1)"), 5).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 5, 3, 5, 7, 9, 11]
