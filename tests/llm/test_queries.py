"""Whole queries on tables written by the tests, against plain versions of what they return.

All texts, addresses, numbers and chat turns are made up.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from flightlens.llm import chat, exact, mixing, personal, toxicity, urls

DOCS = "doc_id long, text string, lang string, spans string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_page_verdicts(spark, scratch):
    rng = random.Random(1)
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    hosts = ["example.com", "WWW.example.COM", "a.www.example.com", "notexample.com", "x.NET", "net", "com", "comx", "site.org", "É.com", "", "user@h.com:80"]
    paths = ["", "/", "/en/", "/en", "/en/a.html", "/es/1/2", "/fr/x", "/EN/", "/de/é"]
    rows = [(i, f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=://x.com/en/', '#top', '?a#b'])}") for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "example.com/en/"), (1003, "a://b.com/x://c.net/es/"), (5, "http://example.com/en/")]
    spark.createDataFrame([(*r, "<p>some words</p>") for r in rows], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    want = []
    for i, url in rows:
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest).group()
        path = re.match("[^?#]*", rest[len(host) :]).group()
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
        fitting = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        want.append((i, host, path, max(fitting, key=len, default=None)))
    got = urls.page_verdicts(spark, scratch).collect()
    key = lambda r: tuple(x or "" for x in r[1:]) + (r[0],)
    assert sorted(((r["page_id"], r["host"], r["path"], r["rule"]) for r in got), key=key) == sorted(want, key=key)
    assert all(r["verdict"] == rules[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block") for r in got)


def plain_base(text: str) -> list[tuple]:
    """The patterns as they read, one finditer for each kind."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    order = list(checks)
    spans = [(m.start(), order.index(kind), kind, m.end()) for kind, (pattern, right) in checks.items() for m in re.finditer(pattern, text) if right(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_personal_data(spark, scratch):
    rng = random.Random(2)
    items = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100", "+49 30 1234567890123", "10.0.0.255", "1.2.3.256", "1.2.3.4.5", "me@x.org", "a@b", "a@b.c@d.e",
             "12345678901234", "00000000000000", "é", "ü@é.de", "𝔘", " ", ". ", "-", "+", "7", "\n", "word"]
    texts = ["".join(rng.choice(items) + rng.choice(["", " ", " and "]) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "1 " * 20_000 + "me@x.org"), (3, texts[3])]
    spark.createDataFrame([(*r, "en", "clash") for r in rows], DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(personal.personal_data(spark, scratch).collect(), key=lambda r: r["doc_id"])
    assert len(got) == len(rows)
    for (i, text), r in zip(sorted(rows, key=lambda r: r[0]), got):
        base = plain_base(text or "")
        listed = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert r["doc_id"] == i and r["base_sha256"] == sha(",".join(listed)), text
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [sum(b[0] == kind for b in base) for kind in ("email", "ip", "card", "phone")]
        assert set(listed) <= set(r["spans"].split(","))


def test_exact_copies(spark, scratch):
    rng = random.Random(3)
    base = [" ".join(rng.choice("a b é the 𝔘".split()) for _ in range(rng.choice([1, 5, 3000]))) for _ in range(12)]
    texts = [rng.choice(base).replace(" ", rng.choice([" ", "  ", "\t\r\n"]), 2) for _ in range(120)] + [None, "", " ", "\x0b\x0c", "\xa0", None]
    rows = [(i * 5 % 126, text, None, None) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text, *_ in rows}
    groups = {}
    for i, text in plain.items():
        groups.setdefault(text, []).append(i)
    want = sorted((i, min(groups[text]), len(groups[text]), i == min(groups[text]), sha(text)) for i, text in plain.items())
    assert sorted(map(tuple, exact.exact_copies(spark, scratch).collect())) == want


def test_toxicity_never_sees_held_out_labels(spark, scratch):
    rng = random.Random(4)
    word = lambda: rng.choice("red blue green house tree river stone bird".split())
    rows = [(i, ". ".join(" ".join(word() for _ in range(6)) for _ in range(5)) + (". you grumblewort" if i % 4 == 0 else ""), None, None) for i in range(400)]
    is_held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    results = []
    for name, lie in (("right", 0), ("wrong", 1)):
        folder = f"{scratch}/{name}"
        spark.createDataFrame([*rows, (900, None, None, None)], DOCS).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, 1, int(i % 4 == 0) ^ (lie if is_held(i) else 0)) for i, *_ in rows]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        results.append({r["doc_id"]: r for r in toxicity.document_toxicity(spark, folder).collect()})
    right, wrong = results
    assert {i: r["score"] for i, r in right.items()} == pytest.approx({i: r["score"] for i, r in wrong.items()})
    for i, r in right.items():
        assert r["held_out"] == is_held(i) and r["predicted"] == int(r["score"] >= 0.5) == int(i % 4 == 0 and i < 900)


def test_mixing_rates_reach_the_targets(spark, scratch):
    rng = random.Random(5)
    said = {"en": "the of and to in", "de": "der die und zu im", "es": "el los y para en", "fr": "le les et pour dans"}
    langs = rng.choices(list(said), [6, 2, 1, 1], k=400)
    rows = [(i, " ".join(rng.choice(said[lang].split()) for _ in range(rng.randint(5, 80))), lang, "") for i, lang in enumerate(langs)]
    spark.createDataFrame([*rows, (900, None, None, None)], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = mixing.mixing_rates(spark, scratch).collect()
    assert len(got) == 401 and min(r["rate"] for r in got) >= 0
    totals = {lang: 0.0 for lang in said}
    for r in got:
        if r["doc_id"] < 400:
            assert r["tokens"] == len(rows[r["doc_id"]][1].split())
            totals[langs[r["doc_id"]]] += r["rate"] * r["tokens"]
    shares = np.array([totals[lang] for lang in mixing.TARGETS]) / sum(totals.values())
    assert np.allclose(shares, list(mixing.TARGETS.values()), atol=0.01)


def test_conversations_that_none_continues(spark, scratch):
    rng = random.Random(6)
    logs = {i: tuple(rng.choice("ab") for _ in range(rng.randint(1, 5))) for i in range(120)}
    rows = [(i, t, "user" if t % 2 == 0 else "assistant", text) for i, turns in logs.items() for t, text in enumerate(turns)]
    spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").write.parquet(f"{scratch}/conversations.parquet")
    want = {}
    for i, turns in logs.items():
        if not any(len(other) > len(turns) and other[: len(turns)] == turns for other in logs.values()):
            same = [j for j, other in logs.items() if other == turns]
            text = "".join(f"<|{'assistant' if t % 2 else 'user'}|>\n{said}\n<|end|>\n" for t, said in enumerate(turns))
            want[min(same)] = (len(turns), len(same), text)
    got = {r["conv_id"]: (r["turns"], r["copies"], r["text"]) for r in chat.training_conversations(spark, scratch).collect()}
    assert got == want and len(want) > 10
