"""Mixing documents to target weights of their domains.

A document may belong to several domains in part. A classifier fitted to a
labelled table gives each document its domain posteriors. Then every document
gets a rate, its expected number of copies, so that the expected tokens of
each domain match the targets: nonnegative least squares, solved by projected
gradient steps in which the executors only send sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.labelled import labelled_sample
from flightlens.llm.staging import staged
from flightlens.llm.words import hash_words, slices

BUCKETS_LOG2 = 16
TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


@dataclass
class DomainModel:
    """Log probability of each hashed word in each domain, and of each domain."""

    domains: list[str]
    words: np.ndarray
    prior: np.ndarray


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64)


def fit_domains(documents: DataFrame, labelled: DataFrame, per_domain: int = 5_000) -> DomainModel:
    """Fit a multinomial naive Bayes classifier to ``labelled`` (doc_id, domain).

    About ``per_domain`` documents of each domain are read at most. Rows without a
    domain are left out; with no labelled row at all the model has no domains.
    """
    sample = labelled_sample(documents, labelled, "domain", per_domain)
    priors = {r["label"]: r["weight"] for r in sample.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    if not priors:
        return DomainModel([], np.zeros((0, 1 << BUCKETS_LOG2)), np.zeros(0))
    domains = sorted(priors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(domains), 1 << BUCKETS_LOG2), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"))
                domain = np.array([domains.index(d) for d in part.column("label").to_pylist()], np.int64)
                at = np.repeat(domain, np.diff(words.bounds)) << BUCKETS_LOG2 | _buckets(words.hashes)
                table += np.bincount(at, minlength=table.size).reshape(table.shape)
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table.ravel()[at])], ["place", "words"])

    # At most one row for each domain and bucket reaches the driver.
    counts = sample.mapInArrow(count, "place long, words long").groupBy("place").agg(F.sum("words").alias("words")).toArrow()
    table = np.zeros(len(domains) << BUCKETS_LOG2)
    table[counts["place"].to_numpy()] = counts["words"].to_numpy()
    table = table.reshape(len(domains), -1)
    # Smoothed by share, so a domain with more text is not surer of words it lacks.
    table = table / np.maximum(table.sum(1, keepdims=True), 1) + 1e-6
    weights = np.array([priors[d] for d in domains])
    return DomainModel(domains, np.log(table / table.sum(1, keepdims=True)), np.log(weights / weights.sum()))


def domain_posteriors(documents: DataFrame, model: DomainModel, evidence: float = 20.0) -> DataFrame:
    """(doc_id, tokens, posterior) of every row; tokens counts words.

    A long text counts as ``evidence`` words of its average content, so one
    that mixes domains keeps a part in each. A text without words has 0
    tokens and the prior.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"))
                tokens, at = np.diff(words.bounds), _buckets(words.hashes)
                summed = np.zeros((len(part), len(model.domains)))
                for domain, row in enumerate(model.words):
                    summed[:, domain] = np.diff(np.r_[0.0, np.cumsum(row[at])][words.bounds])
                logits = model.prior + summed * np.minimum(1, evidence / np.maximum(tokens, 1))[:, None]
                p = np.exp(logits - logits.max(1, keepdims=True, initial=-np.inf))
                p /= p.sum(1, keepdims=True)
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * len(model.domains))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(tokens), pa.ListArray.from_arrays(offsets, pa.array(p.ravel()))], ["doc_id", "tokens", "posterior"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens long, posterior array<double>")


def _dot(posterior: Column, values: Column) -> Column:
    return F.aggregate(F.zip_with(posterior, values, lambda p, v: p * v), F.lit(0.0), lambda a, b: a + b)


def fit_rates(members: DataFrame, targets: list[float], total: float | None = None, least: float = 0.0,
              steps: int = 50, tolerance: float = 1e-4) -> tuple[Column, list[float]]:
    """The rate of a row as a column over ``members`` (tokens, posterior), and the domain totals it reaches.

    Minimises the squared distance between expected domain tokens and
    ``targets`` (shares of ``total`` times all tokens), with rates of
    ``least`` or more. Without ``total``, the tokens stay as many as they are,
    or grow until the domain that is most above its target fits at ``least``.
    Residuals are whitened by the domains' overlap and a
    long text moves no further than a short one, which makes 1 a safe step.
    A row's rate follows from the residuals so far, so only those few numbers
    travel and no rates are stored between steps.
    """
    size = len(targets)
    if not sum(targets):
        return F.lit(max(1.0, least)), []
    overlap = members.select(*(F.sum(F.col("tokens") * F.col("posterior")[i] * F.col("posterior")[j]).alias(f"m{i}_{j}") for i in range(size) for j in range(size)),
                             *(F.sum(F.col("tokens") * F.col("posterior")[i]).alias(f"s{i}") for i in range(size))).first()
    values = np.array([x or 0.0 for x in overlap])
    whiten = np.linalg.pinv(values[: size * size].reshape(size, size))
    now = values[size * size :]
    shares = np.array(targets) / sum(targets)
    if total is None:
        aimed = shares > 0
        total = max(1.0, least * (now[aimed] / shares[aimed]).max() / (now.sum() or 1.0))
    goal = shares * now.sum() * total
    start, moves = max(1.0, least), []
    now = now * start

    def rate() -> Column:
        if not moves:
            return F.lit(start)
        history = F.array(*(F.array(*map(F.lit, move)) for move in moves))
        return F.aggregate(history, F.lit(start), lambda r, move: F.greatest(F.lit(float(least)), r - _dot(F.col("posterior"), move)))

    for _ in range(steps):
        if not now.sum() or np.abs(now - goal).max() <= tolerance * goal.sum():
            break
        moves.append([float(x) for x in whiten @ (now - goal)])
        rated = members.select("posterior", (F.col("tokens") * rate()).alias("expected"))
        before, now = now, np.array(rated.select(*(F.sum(F.col("expected") * F.col("posterior")[i]) for i in range(size))).first(), float)
        if np.abs(now - before).max() <= tolerance / 10 * goal.sum():
            break
    return rate(), now.tolist()


def document_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None, least: float = 0.0) -> DataFrame:
    """(doc_id, tokens, posterior, rate) of every row, so that domains get the target shares of tokens.

    ``targets`` names each domain of ``labelled`` that shall remain; others
    aim at 0. ``total`` and ``least`` are those of ``fit_rates``. Texts without
    words keep a rate too, which changes no total. If no document of a target
    domain is labelled, nothing is known to aim at and all rates are equal.
    """
    model = fit_domains(documents, labelled)
    members = staged(domain_posteriors(documents, model), "posteriors")
    rate, _ = fit_rates(members, [targets.get(d, 0.0) for d in model.domains], total, least)
    return members.withColumn("rate", rate)


def mix(documents: DataFrame, rates: DataFrame, seed: int = 7) -> DataFrame:
    """Each row as often as its rate says: the whole part always, one more with the chance of the rest.

    ``rates`` has doc_id and rate; the draw is fixed by doc_id and ``seed``.
    All columns stay, whatever their names.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    copies = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).select("doc_id", F.floor(F.col("rate") + draw).cast("int").alias("copies"))
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    found = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))).where("copies > 0")
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def labelled_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Domains for training: the language of the documents that the labels call good, whose tag can be trusted."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    return documents.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate of every document for the language shares in TARGETS, at an unchanged number of tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return document_rates(documents, labelled_languages(documents, labels), TARGETS)
