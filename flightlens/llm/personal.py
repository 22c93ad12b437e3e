"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is well-formed. A character tagger, trained on spans that
the patterns are sure of, adds what they miss, such as a card number right
behind a phone number, which a pattern takes for one long number. It reads overlapping windows around digits and @ signs, since
every kind contains one of them; each character takes its tag from the window
in which it stands most centrally, so spans are whole wherever windows end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import tagger

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]+")
# What a text with an item of any kind has in it.
SHAPE = r"@[A-Za-z0-9-]+\.|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[\x20-]?[0-9]){13}|\+[0-9][\x20().0-9-]{8}"
WINDOW, STRIDE, MARGIN = 64, 32, 24
# Classes: each ASCII character that is no letter or digit, then digits, small letters, capitals and all others.
CLASS = np.r_[np.arange(128), 128].astype(np.uint8)
CLASS[48:58], CLASS[97:123], CLASS[65:91] = 48, 97, 65
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches around each @, in time proportional to the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        if found := DOMAIN.match(text, at + 1):
            start = at
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                yield start, found.end()
                free = found.end()
        at = text.find("@", max(at + 1, free))


def shaped_spans(text: str) -> Iterator[tuple[Span, bool]]:
    """Spans with the shape of a kind, and whether their numbers are right too."""
    for start, end in _emails(text):
        yield ("email", start, end), True
    for m in IP.finditer(text):
        yield ("ip", *m.span()), all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))
    for m in CARD.finditer(text):
        if 14 <= len(digits := re.sub("[^0-9]", "", m.group())) <= 19:
            yield ("card", *m.span()), passes_luhn(digits)
    for m in PHONE.finditer(text):
        yield ("phone", *m.span()), 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15


def base_spans(text: str) -> list[Span]:
    """Well-formed personal data, by start and then by kind."""
    return _sorted(span for span, right in shaped_spans(text) if right)


def _sorted(spans) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    return CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def windows(text: str) -> np.ndarray:
    """Starts of the windows that cover each digit and @ with a margin; they may begin before the text and end after it."""
    starts: list[int] = []
    reach = None
    for m in MARK.finditer(text):
        low, high = m.start() - MARGIN, m.end() + MARGIN
        low = low if reach is None or low > reach else starts[-1] + STRIDE
        while reach is None or reach < high:
            starts.append(low)
            reach, low = low + WINDOW, low + STRIDE
    return np.array(starts, np.int64)


def cut(values: np.ndarray, starts: np.ndarray, fill: int) -> np.ndarray:
    """The windows of an array, filled up beyond its ends."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = (at >= 0) & (at < len(values))
    return np.where(inside, values[np.clip(at, 0, max(len(values) - 1, 0))] if len(values) else fill, fill)


def reconcile(starts: np.ndarray, tags: np.ndarray) -> list[Span]:
    """Spans from the tags of one text's windows: 0 is outside, 1 + 2k begins kind k and 2 + 2k continues it."""
    at = (starts[:, None] + np.arange(WINDOW)).ravel()
    central = np.tile(-np.abs(np.arange(WINDOW) - (WINDOW - 1) / 2), len(starts))
    order = np.lexsort((central, at))
    last = np.r_[at[order][1:] != at[order][:-1], True]
    at, tag = at[order][last], tags.ravel()[order][last]
    kind = np.where(tag > 0, (tag - 1) // 2, -1)
    new = np.r_[True, (np.diff(at) > 1) | (kind[1:] != kind[:-1]) | ((tag[1:] % 2 == 1) & (tag[:-1] != tag[1:]))]
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(at)] - 1
    return [(KINDS[kind[a]], int(at[a]), int(at[b]) + 1) for a, b in zip(begin, end) if kind[a] >= 0]


def plausible(text: str, span: Span) -> bool:
    """Whether an added span is right by itself: within the text, no part of a longer word, and with the numbers of its kind."""
    kind, start, end = span
    if start < 0 or end > len(text) or (start and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum()):
        return False
    inside = text[start:end]
    if kind == "email":  # with letters that the pattern does not know
        name, _, domain = inside.rpartition("@")
        return bool(name) and DOMAIN.fullmatch(domain) is not None
    if kind == "phone":  # without a country code too
        return not inside.isdigit() and 10 <= sum(c in "0123456789" for c in inside) <= 15
    return (kind, 0, len(inside)) in base_spans(inside)


def tagged(text: str, spans: list[Span]) -> np.ndarray:
    """The tag of each character."""
    tags = np.zeros(len(text), np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def drawn_together(text: str, span: Span, others: list[tuple[str, str]]) -> tuple[str, list[Span]]:
    """The words around a span, with ``others`` (kind, item) put right before it, and where all items stand then."""
    kind, start, end = span
    joined, spans = re.search(r"[^0-9@.]*$", text[max(start - WINDOW, 0) : start]).group(), []
    for name, item in [*others, (kind, text[start:end])]:
        spans.append((name, len(joined), len(joined) + len(item)))
        joined += item + " "
    return joined[:-1] + re.match(r"[^0-9@.]*", text[end : end + WINDOW]).group(), spans


def training_windows(rows: Iterator[tuple[str, list[Span], list[Span]]], per_text: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes and tags of windows of each text (text, spans, doubtful), and of its items drawn together with earlier ones."""
    recent: list[tuple[str, str]] = []
    for text, spans, doubtful in rows:
        starts = windows(text)
        starts = starts[:: max(-(-len(starts) // per_text), 1)]
        starts = starts[~cut(tagged(text, doubtful), starts, 0).any(1)]
        yield cut(classes(text), starts, 32), cut(tagged(text, spans), starts, 0)
        for span in spans[:per_text]:
            joined, places = drawn_together(text, span, recent)
            starts = windows(joined)
            yield cut(classes(joined), starts, 32), cut(tagged(joined, places), starts, 0)
            recent = [*recent[-1:], (span[0], text[span[1] : span[2]])]


def fit_tagger(labelled: DataFrame, rows: int = 4_000, per_text: int = 50, steps: int = 400) -> tagger.Params | None:
    """Train on windows of at most ``rows`` texts of ``labelled`` (text, spans, doubtful).

    spans has kind, start and end. Windows that touch a ``doubtful`` stretch
    (the same columns) are left out. Of a text with more than ``per_text``
    windows, as many are taken at even distances. Without any span the result
    is None.
    """

    def windowed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = lambda spans: [(s["kind"], s["start"], s["end"]) for s in spans]
        for frame in frames:
            for x, y in training_windows(zip(frame["text"], frame["spans"].map(plain), frame["doubtful"].map(plain)), per_text):
                yield pd.DataFrame({"x": [w.astype(np.uint8).tobytes() for w in x], "y": [w.astype(np.uint8).tobytes() for w in y]})

    sample = labelled.where(F.size("spans") > 0).orderBy(F.xxhash64("text"), "text").limit(rows)
    found = sample.mapInPandas(windowed, "x binary, y binary").toPandas()
    x, y = (np.frombuffer(b"".join(found[c]), np.uint8).reshape(-1, WINDOW).astype(np.int64) for c in "xy")
    return tagger.train(tagger.new_params(129, 1 + 2 * len(KINDS)), x, y, steps) if y.any() else None


def pattern_labels(documents: DataFrame) -> DataFrame:
    """(text, spans, doubtful) for training: well-formed spans, and look-alikes whose numbers are wrong."""

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [list(shaped_spans(text)) for text in frame["text"]]
            named = lambda right: [[dict(zip(("kind", "start", "end"), span)) for span, ok in spans if ok == right] for spans in found]
            yield pd.DataFrame({"text": frame["text"], "spans": named(True), "doubtful": named(False)})

    span = "array<struct<kind:string,start:int,end:int>>"
    return documents.select("text").mapInPandas(label, f"text string, spans {span}, doubtful {span}")


def find_personal(documents: DataFrame, params: tagger.Params | None) -> DataFrame:
    """(doc_id, base, spans) of every row of ``documents`` (doc_id, text).

    base has the well-formed spans as (kind, start, end) in code points; spans
    has these and those of the tagger that overlap none of them. A null text
    counts as empty, and repeated rows give the same result each.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 500):
                part = frame.iloc[low : low + 500]
                texts = [text or "" for text in part["text"]]
                base = [base_spans(text) if MARK.search(text) else [] for text in texts]
                starts = [windows(text) if params else np.zeros(0, np.int64) for text in texts]
                cuts = np.cumsum([0, *map(len, starts)])
                x = np.concatenate([cut(classes(text), own, 32) if len(own) else np.zeros((0, WINDOW), np.uint8) for text, own in zip(texts, starts)]).astype(np.int64)
                tags = np.concatenate([tagger.decode(params, x[a : a + 1024]) for a in range(0, len(x), 1024)] or [x])
                spans = []
                for text, sure, own, a, b in zip(texts, base, starts, cuts, cuts[1:]):
                    added = reconcile(own, tags[a:b]) if b > a else []
                    spans.append(_sorted([*sure, *(s for s in added if plausible(text, s) and not any(s[1] < t[2] and t[1] < s[2] for t in sure))]))
                as_rows = lambda lists: [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in lists]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "base": as_rows(base), "spans": as_rows(spans)})

    span = "array<struct<kind:string,start:int,end:int>>"
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id long, base {span}, spans {span}")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document.

    Returns doc_id, the number of well-formed items of each kind, the SHA-256
    of their list and the list of all spans; an item reads kind:start:end.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    marked = documents.where(F.col("text").rlike("[0-9@]") & F.col("text").rlike(SHAPE))
    chosen = marked.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(4_000)
    found = find_personal(documents, fit_tagger(pattern_labels(documents.join(F.broadcast(chosen), "doc_id", "left_semi").where("text is not null"))))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
