"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept. All but the last
return the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.exact import drop_copies
from flightlens.llm.mixing import TARGETS, document_rates, labelled_languages, mix
from flightlens.llm.near import drop_near_copies
from flightlens.llm.packing import pack
from flightlens.llm.staging import staged
from flightlens.llm.toxicity import drop_toxic, fit


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that are likelier toxic than not."""
    return drop_toxic(docs, fit(docs, _labels(spark, sf_dir)))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that differ in white space at most, keep the one with the smallest doc_id."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_copies(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the languages to their target shares by repeating documents; each stays once at least."""
    rates = document_rates(docs, labelled_languages(docs, _labels(spark, sf_dir)), TARGETS, least=1.0)
    return mix(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1,024; the tokenizer lies in TOKENIZER_DIR."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", keep_one_of_equal_texts),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
