"""Exact copies of documents, found through chunk recipes.

Texts are cut where their content says so, so equal passages give equal
chunks. A chunk travels once, to verify that its 64-bit key names one text
only; from then on a document is the ordered list of its chunks' identifiers,
and documents are compared by these short lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.staging import staged

# A chunk has 256 characters at least and ends after a blank that follows one
# of these letters; without one it ends at 4,096 characters.
CHUNK = r"(?s).{256,4096}?(?<=[dnst] )|.{1,4096}"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunk_key(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def recipes(documents: DataFrame, key=chunk_key) -> DataFrame:
    """(doc_id, text_sha256, recipe) of every row of ``documents`` (doc_id, text).

    Two rows have equal recipes exactly if their normalised texts are equal.
    ``key`` maps a chunk to a number. Where one key names several chunks, they
    are told apart by their text and numbered.
    """
    texts = documents.select("doc_id", normalised(F.col("text")).alias("text"))
    pieces = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    short = staged(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.transform(pieces, key).alias("recipe")), "recipes")
    chunks = texts.select(F.explode(pieces).alias("chunk")).select(key(F.col("chunk")).alias("key"), "chunk").distinct()
    shared = staged(chunks.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1").select("key"), "shared-keys")
    if shared.isEmpty():
        return short
    numbers = chunks.join(shared, "key").select("chunk", F.row_number().over(Window.partitionBy("key").orderBy("chunk")).cast("long").alias("number"))
    placed = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.posexplode(pieces).alias("place", "chunk"))
    # Rows of one doc_id and text have the same chunks, so they need them once.
    marks = placed.distinct().join(numbers, "chunk").groupBy("doc_id", "text_sha256").agg(
        F.array_sort(F.collect_list(F.struct("place", "number"))).alias("marks"))
    same = (short["doc_id"].eqNullSafe(marks["doc_id"])) & (short["text_sha256"] == marks["text_sha256"])
    numbered = F.concat("recipe", F.coalesce(F.transform("marks", lambda m: m["number"]), F.array().cast("array<bigint>")))
    return short.join(marks, same, "left").select(short["doc_id"], short["text_sha256"], numbered.alias("recipe"))


def exact_groups(documents: DataFrame, key=chunk_key) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest doc_id stays. A null text equals
    an empty one. A null doc_id is larger than all others; repeated rows of
    the doc_id that stays are all marked kept.
    """
    rows = recipes(documents, key)
    # Written before the join, so that Spark can deal a large group to many tasks.
    groups = staged(rows.groupBy(F.col("recipe").alias("same")).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    return rows.join(groups, F.col("recipe") == F.col("same")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns, whatever their names."""
    kept = exact_groups(documents).where("kept").select("doc_id", F.col("text_sha256").alias("sha")).distinct()
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.sha2(normalised(F.col("text")), 256).alias("own"))
    found = rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("sha")))
    return found.dropDuplicates(["sha"]).select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays for its text and the size of its group."""
    return exact_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
