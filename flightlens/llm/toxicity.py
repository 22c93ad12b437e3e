"""Toxic documents, found by sentence.

Only whole documents carry labels, but a few sentences make a document toxic.
Each sentence gets a probability from its words and their beginnings; a document is clean if all
of its sentences are, so its probability is a noisy-or of theirs. Training
fits the word weights to the document labels through that noisy-or, and the
same weights then point to the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.labelled import labelled_sample
from flightlens.llm.words import Words, hash_words, slices

BUCKETS_LOG2 = 20


def _buckets(words: Words) -> np.ndarray:
    """Two features for each word in turn: itself and its beginning."""
    hashes = np.stack([words.hashes, words.beginnings()], 1).ravel()
    return (hashes >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64)


@dataclass
class SentenceModel:
    """Weights of hashed words (buckets, weights) and the bias of a sentence."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << BUCKETS_LOG2)
        dense[self.buckets] = self.weights
        return dense


def _word_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word buckets of each text, with its label."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = hash_words(part.column("text"))
            owner = np.repeat(np.arange(len(part)), 2 * np.diff(words.bounds))
            pairs = np.unique((owner << BUCKETS_LOG2) | _buckets(words))
            labels = part.column("label").to_numpy(zero_copy_only=False)[pairs >> BUCKETS_LOG2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels.astype(np.int32)), pa.array((pairs & ((1 << BUCKETS_LOG2) - 1)).astype(np.int32))], ["label", "bucket"])


def _told_sentences(chosen: np.ndarray):
    """For each text its number of sentences and, for the chosen buckets in it, sentence and feature number."""
    number = np.full(1 << BUCKETS_LOG2, -1)
    number[chosen] = np.arange(len(chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"))
                firsts, of_text = words.sentences()
                feature = number[_buckets(words)]
                at = np.flatnonzero(feature >= 0)
                sentence = np.searchsorted(firsts, at // 2, side="right") - 1
                cuts = pa.array(np.searchsorted(at, 2 * words.bounds).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column("label").cast(pa.int32()), part.column("weight").cast(pa.float64()),
                    pa.array(np.diff(of_text)),
                    pa.ListArray.from_arrays(cuts, pa.array(sentence.astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(feature[at].astype(np.int32))),
                ], ["label", "weight", "sentences", "sentence", "feature"])

    return run


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 5_000,
        max_features: int = 4096, min_texts: int = 4, steps: int = 300, penalty: float = 1e-4) -> SentenceModel:
    """Fit word weights to document labels (1 = toxic) through the noisy-or.

    About ``per_class`` labelled documents of each class are read at most. Words
    must occur in ``min_texts`` of them and tell the classes apart by four
    standard errors; the ``max_features`` clearest are kept. Without toxic and
    clean examples, or without telling words, no sentence can be told apart:
    each gets the share of toxic labels.
    """
    sample = labelled_sample(documents, labels, label, per_class)
    sizes = {int(r["label"]): (r["n"], r["weight"]) for r in sample.groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    toxic, clean = sizes.get(1, (0, 0.0)), sizes.get(0, (0, 0.0))
    share = min(max(toxic[1] / max(toxic[1] + clean[1], 1), 1e-4), 1 - 1e-4)
    flat = SentenceModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    if not toxic[0] or not clean[0]:
        return flat
    counts = sample.mapInArrow(_word_presence, "label int, bucket int").groupBy("bucket").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("a"), F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).alias("b"))
    p, q = F.col("a") / toxic[0], F.col("b") / clean[0]
    pooled = (F.col("a") + F.col("b")) / (toxic[0] + clean[0])
    score = F.abs(p - q) / F.sqrt(pooled * (1 - pooled) * (1 / toxic[0] + 1 / clean[0]) + 1e-9)
    telling = counts.where(F.col("a") + F.col("b") >= min_texts).select("bucket", score.alias("z")).where("z >= 4")
    chosen = np.array(sorted(r["bucket"] for r in telling.orderBy(F.desc("z"), "bucket").limit(max_features).collect()), np.int64)
    if not len(chosen):
        return flat
    rows = sample.mapInArrow(_told_sentences(chosen), "label int, weight double, sentences long, sentence array<int>, feature array<int>").toArrow().combine_chunks()
    return _train(rows, chosen, steps, penalty)


def _train(rows: pa.Table, chosen: np.ndarray, steps: int, penalty: float) -> SentenceModel:
    """Minimise the weighted log loss of the documents with Adam."""
    column = lambda name: rows.column(name).combine_chunks()
    y = column("label").to_numpy() == 1
    weight = column("weight").to_numpy() / column("weight").to_numpy().sum()
    total = column("sentences").to_numpy().astype(float)
    lists = column("sentence")
    owner = np.repeat(np.arange(len(y)), np.diff(lists.offsets.to_numpy()))
    feature = column("feature").flatten().to_numpy()
    # Sentences with a telling word; all others of a text share one probability.
    _, first, sentence = np.unique(np.stack([owner, lists.flatten().to_numpy()]), axis=1, return_index=True, return_inverse=True)
    sentence, of = sentence.ravel(), owner[first]
    plain = total - np.bincount(of, minlength=len(y))
    theta, m, v = np.zeros(len(chosen) + 1), 0.0, 0.0
    theta[-1] = -6.0
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[feature], minlength=len(of))
        told, rest = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-theta[-1]))
        evidence = np.bincount(of, np.logaddexp(0, z), minlength=len(y)) + plain * np.logaddexp(0, theta[-1])
        slope = weight * np.where(y, -1 / np.expm1(np.clip(evidence, 1e-6, 500)), 1.0)
        by_sentence = slope[of] * told
        grad = np.r_[np.bincount(feature, by_sentence[sentence], minlength=len(chosen)), by_sentence.sum() + (slope * plain).sum() * rest]
        grad[:-1] += penalty * theta[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        theta -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return SentenceModel(chosen, theta[:-1], float(theta[-1]))


def _texts(batches: Iterator[pa.RecordBatch], model: SentenceModel) -> Iterator[tuple]:
    """For each slice of a batch: its rows, its words, the sentences' first words and logits, each text's sentences and probability."""
    table = model.table()
    for batch in batches:
        for part in slices(batch, "text"):
            words = hash_words(part.column("text"))
            firsts, of_text = words.sentences()
            z = model.bias + (np.add.reduceat(table[_buckets(words)], 2 * firsts) if len(firsts) else np.zeros(0))
            clean = np.r_[0.0, np.cumsum(np.logaddexp(0, z))][of_text]
            yield part, words, firsts, z, of_text, -np.expm1(-np.diff(clean))


def score(documents: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """(doc_id, toxicity, offending) of every document, read as whole texts.

    toxicity runs from 0 to 1. offending lists the sentences whose own
    probability is at least half of the worst one's, for documents at or
    above ``threshold``; it is empty for others. A null or empty text has no
    sentences and scores 0. Repeated rows are scored alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, firsts, z, of_text, p in _texts(batches, model):
            found = [_offending(words, firsts, z, of_text, t) if p[t] >= threshold else [] for t in range(len(part))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p), pa.array(found, pa.list_(pa.string()))], ["doc_id", "toxicity", "offending"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("toxicity", T.DoubleType()), T.StructField("offending", T.ArrayType(T.StringType()))])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _offending(words: Words, firsts: np.ndarray, z: np.ndarray, of_text: np.ndarray, t: int) -> list[str]:
    own = np.arange(of_text[t], of_text[t + 1])
    if not len(own):
        return []
    p = 1 / (1 + np.exp(-z[own]))
    begins = np.r_[words.begins[firsts[own]], words.offsets[t + 1]]
    return [words.data[begins[k] : begins[k + 1]].tobytes().decode().strip() for k in np.flatnonzero(p >= p.max() / 2)]


def drop_toxic(documents: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, *_, p in _texts(batches, model):
            yield part.filter(pa.array(p < threshold))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that training leaves for evaluation."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from the labels of four fifths of them.

    Returns doc_id, held_out (its labels were not used), score, predicted
    (1 from a score of 0.5) and the offending sentences.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scored = score(documents, fit(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")
