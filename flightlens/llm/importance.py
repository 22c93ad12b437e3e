"""Drawing documents that resemble a target collection, without replacement.

Words are counted in a fixed number of hashed buckets, in all documents and in
the target texts. A bucket gains by how much commoner it is in the target. A
document's weight is the mean gain of its words; adding Gumbel noise makes the
highest scores a draw with chances in proportion to the exponential of the
weights. The lowest score drawn is found by bisection: each step counts the
stored scores above a number, so no step sorts or moves the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from math import floor, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.staging import staged
from flightlens.operators.ranking import running_total

# Digits, letters and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_buckets(text: Column, buckets: int) -> Column:
    """The bucket of each word of a text, in its order; ASCII capitals equal small letters."""
    words = F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda word: (F.crc32(word) % buckets).cast("int"))


def bucket_uses(rows: DataFrame) -> dict[int, int]:
    """How often each bucket occurs in the arrays ``buckets``; bounded by the number of buckets."""
    uses = rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("uses"))
    return {r["bucket"]: r["uses"] for r in uses.collect()}


def gains(source: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """For each bucket, 1,000 times the logarithm of its share of the target over that of the source, both smoothed by one."""
    all_source, all_target = sum(source.values()) + buckets, sum(target.values()) + buckets
    return [floor(1000 * log((target.get(b, 0) + 1) * all_source / ((source.get(b, 0) + 1) * all_target))) for b in range(buckets)]


def floored_mean(total: Column, count: Column) -> Column:
    """total / count rounded down, exactly; 0 where count is 0."""
    safe = F.greatest(count, F.lit(1))
    return ((total - F.pmod(total, safe)) / safe).cast("long")


def noise(doc_id: Column, seed: int) -> Column:
    """1,000 times a Gumbel draw that doc_id and ``seed`` fix, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def score_documents(documents: DataFrame, target: DataFrame, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score) of every row of ``documents`` (doc_id, text), for the likeness to ``target`` (text)."""
    hashed = staged(documents.select(F.col("doc_id").cast("long"), word_buckets(F.col("text"), buckets).alias("buckets")), "word-buckets")
    gained = gains(bucket_uses(hashed), bucket_uses(target.select(word_buckets(F.col("text"), buckets).alias("buckets"))), buckets)
    # Text that the optimizer turns into one constant array.
    gain = F.split(F.lit(",".join(map(str, gained))), ",").cast("array<int>")
    total = F.aggregate("buckets", F.lit(0).cast("long"), lambda total, bucket: total + gain[bucket])
    weighed = hashed.select("doc_id", F.size("buckets").cast("long").alias("n_features"), total.alias("total"))
    weighed = weighed.select("doc_id", "n_features", floored_mean(F.col("total"), F.col("n_features")).alias("weight"))
    return weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def bisect(low: int, high: int, holds: Callable[[int], bool]) -> int:
    """The largest number from ``low`` to ``high`` for which ``holds``, which is true up to some number; ``low`` is taken to hold."""
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if holds(middle) else (low, middle - 1)
    return low


def last_drawn(scored: DataFrame, draws: int) -> tuple[int, int]:
    """The score and doc_id of the row at place ``draws`` by descending score and ascending doc_id."""
    least, most = scored.agg(F.min("score"), F.max("score")).first()
    score = bisect(least, most, lambda s: scored.where(F.col("score") >= s).count() >= draws)
    left = draws - scored.where(F.col("score") > score).count()
    tied = scored.where(F.col("score") == score)
    first, last = tied.agg(F.min("doc_id"), F.max("doc_id")).first()
    return score, -bisect(-last, -first, lambda d: tied.where(F.col("doc_id") <= -d).count() >= left)


def draw_like(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row; the drawn ones have ranks from 1, the others null.

    ``percent`` of the rows with ``least_words`` words or more are drawn,
    rounded down: those with the highest scores, and of equal scores those with
    the smaller doc_id. Null and empty texts have no words and the weight 0.
    Repeated rows take part once each. A row with a null doc_id has no score
    and is never drawn. An empty target gives every document a weight too, by
    how rare its words are.
    """
    scored = staged(score_documents(documents, target, buckets, seed), "scores")
    able = (F.col("n_features") >= least_words) & F.col("score").isNotNull()
    draws = scored.where(able).count() * percent // 100
    if not draws:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = last_drawn(scored.where(able), draws)
    drawn = able & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    order = [F.desc("score"), "doc_id", "n_features", "weight"]
    ranked = running_total(scored.where(drawn).withColumn("one", F.lit(1).cast("long")), order, "one", "rank").drop("one")
    # Repeated rows of the last doc_id can be more than are left to draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    return ranked.unionByName(scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts, with everything's scores."""
    return draw_like(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
