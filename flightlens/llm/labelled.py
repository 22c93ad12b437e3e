"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.staging import staged


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of about ``per_class`` labelled documents of each class, or all if fewer: (label, weight, text).

    ``labels`` has doc_id and the column ``label`` with few classes. Rows are
    chosen by a hash of doc_id, so every run takes the same ones. weight is
    the number of labelled rows that a sampled row stands for. A doc_id with
    several labels counts once, with its largest; null ids and labels are left out.
    """
    unique = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    counts = {r["label"]: r["n"] for r in unique.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return documents.select(F.lit(None).alias("label"), F.lit(1.0).alias("weight"), "text").limit(0)
    shares = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_class / n))))
    share = shares[F.col("label")]
    chosen = unique.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("doc_id", "label", (1 / share).alias("weight"))
    # The sample has about per_class rows of 24 bytes for each class, whatever the size of the tables.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "weight", "text")
    return staged(texts, "labelled")
