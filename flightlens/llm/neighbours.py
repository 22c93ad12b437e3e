"""Nearest vectors by inner product, found through multi-index hashing.

A learned rotation turns each vector into bits, so that near vectors differ in
few of them. The code is split into substrings of eight bits, and a table lists
the vectors under each value of each substring. Codes within a Hamming radius
agree up to a few bits in one substring at least, so a query looks up all
values that close to its own substrings and finds every code within the
radius. The vectors found are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.staging import staged

BITS = 8
MOST_SUBSTRINGS = 8
FIT_ROWS = 16_384
BLOCK = 32_768
FOUND = "query_id long, vec_id long, score double"


@dataclass
class CodeModel:
    """The rotation to bits, how far each substring is probed and the largest norm."""

    rotation: np.ndarray
    reach: int
    norm: float

    def substrings(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """The substrings of each vector's code, as numbers from 0 to 255.

        Stored vectors get one more component that makes all norms equal, so
        the largest inner product is also the smallest angle.
        """
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(1), 0))
        return np.packbits(np.concatenate([vectors, rest[:, None]], 1) @ self.rotation > 0, axis=1)


def fit_codes(sample: np.ndarray, norm: float, neighbours: int, recall: float = 0.95, rounds: int = 30) -> CodeModel:
    """Learn a rotation that loses least when rounded to signs, and what to probe.

    Of all numbers of substrings and reaches that find a share of ``recall`` of
    the true ``neighbours`` of sampled queries within the sample, the one that
    retrieves the fewest vectors is taken.
    """
    rng = np.random.default_rng(11)
    size = sample.shape[1] + 1
    most = min(max(size // BITS, 1), MOST_SUBSTRINGS)
    model = CodeModel(rng.normal(size=(size, most * BITS)), BITS, norm)
    few = sample[:4096]
    few = np.concatenate([few, np.sqrt(np.maximum(norm**2 - (few**2).sum(1), 0))[:, None]], 1)
    for _ in range(rounds):
        left, _, right = np.linalg.svd(few.T @ np.sign(few @ model.rotation), full_matrices=False)
        model.rotation = left @ right
    asked = np.arange(min(len(sample), 256))
    near = sample[asked] @ sample.T
    near[asked, asked] = -np.inf
    top = np.argsort(-near, axis=1)[:, : min(neighbours, max(len(sample) - 1, 1))]
    apart = np.bitwise_count(model.substrings(sample[asked], True)[:, None] ^ model.substrings(sample, False))
    options = []
    for reach in range(BITS + 1):
        within = apart <= reach
        for parts in range(1, most + 1):
            if np.take_along_axis(within[..., :parts].any(-1), top, 1).mean() >= recall:
                options.append((within[..., :parts].mean() * parts, parts, reach))
    _, parts, model.reach = min(options)
    model.rotation = model.rotation[:, : parts * BITS]
    return model


def _matrix(lists: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(rows, -1).astype(float)


def coded(table: DataFrame, model: CodeModel, known: np.ndarray | None = None, k: int = 0) -> DataFrame:
    """(id, vector, least, substrings) of each row of ``table`` (id, vector).

    For queries, ``known`` has some of the stored vectors, and least is a score
    that ``k`` of these reach, besides the query itself: lower ones can't be among its
    ``k`` best.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                vectors = _matrix(part.column("vector"), len(part))
                least = np.full(len(part), -np.inf)
                if known is not None and len(known) > k:
                    least = -np.partition(-(vectors @ known.T), k, axis=1)[:, k]
                codes = model.substrings(vectors, known is not None)
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * codes.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("vector"), pa.array(least), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel().astype(np.int32)))],
                    ["id", "vector", "least", "substrings"])

    return table.select("id", "vector").mapInArrow(run, f"id long, vector {table.schema['vector'].dataType.simpleString()}, least double, substrings array<int>")


def best_in_bucket(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Query id, vector id and score of each query's k best in a bucket, of those that score ``least`` or more."""
    found = []
    for low in range(0, len(queries), 512):
        own = slice(low, low + 512)
        # Products of whole matrices may round equal vectors differently, so they only select.
        near = queries[own] @ vectors.T
        q, v = np.nonzero((near >= (least[own] - 1e-9 * (1 + np.abs(least[own])))[:, None]) & (query_ids[own, None] != ids))
        score = np.concatenate([np.einsum("ij,ij->i", queries[low + q[a : a + 65536]], vectors[v[a : a + 65536]]) for a in range(0, len(q), 65536)] or [np.zeros(0)])
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((query_ids[low + q[best]], ids[v[best]], score[best]))
    return [np.concatenate(column) for column in zip(*found)]


def look_up(index: DataFrame, queries: DataFrame, reach: int, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the best vectors under the substrings that each query probes.

    Both tables are ``coded``. Buckets with many vectors or probes are dealt
    out in blocks, which meet two by two.
    """
    flips = F.array(*(F.lit(flip) for flip in range(1 << BITS) if flip.bit_count() <= reach))
    listed = index.select("id", "vector", F.posexplode("substrings").alias("part", "key"))
    probes = queries.select("id", "vector", "least", F.posexplode("substrings").alias("part", "own")).select(
        "id", "vector", "least", "part", F.explode(F.transform(flips, lambda flip: F.col("own").bitwiseXOR(flip))).alias("key"))
    # One row for each value of each substring, 2,048 at most.
    blocks = lambda rows, name: rows.groupBy("part", "key").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = F.broadcast(staged(blocks(listed, "v_blocks").join(blocks(probes, "q_blocks"), ["part", "key"]), "bucket-sizes"))

    def dealt(rows: DataFrame, own: str, other: str):
        placed = rows.join(sizes, ["part", "key"]).withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")))
        met = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)))
        return met.drop("v_blocks", "q_blocks").groupBy("part", "key", "v", "q")

    def compare(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(stored) and len(asked):
            found = best_in_bucket(_matrix(asked.column("vector"), len(asked)), asked.column("id").to_numpy(), asked.column("least").to_numpy(),
                                   _matrix(stored.column("vector"), len(stored)), stored.column("id").to_numpy(), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    return dealt(listed, "v", "q").cogroup(dealt(probes, "q", "v")).applyInArrow(compare, FOUND)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k vectors with the largest inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query does not find its own
    vec_id. Ties go to the smaller vec_id; with fewer than k vectors all are
    returned. Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do those of another length than most; a
    repeated row of ``vectors`` counts once.

    The codes are fitted to FIT_ROWS vectors at most. A query for which the
    probes find fewer than k vectors probes further, one bit at a time.
    """

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    stored, asked = usable(vectors), usable(queries)
    square = F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)
    sizes = stored.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("norm")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    stored, asked = (table.where(F.size("vector") == sizes["size"]).dropDuplicates(["id"]) for table in (stored, asked))
    drawn = stored.where(F.pmod(F.xxhash64("id"), F.lit(max(sizes["n"] // FIT_ROWS, 1))) == 0).orderBy(F.xxhash64("id", F.lit(1))).limit(FIT_ROWS).toArrow()
    sample = _matrix(drawn.column("vector"), len(drawn))
    model = fit_codes(sample, sizes["norm"], ceil(k * len(sample) / sizes["n"]))
    index = staged(coded(stored, model), "vector-index")
    # An eighth of the vectors leaves several times k above the least score.
    asked = staged(coded(asked, model, sample[: sizes["n"] // 8], k), "vector-queries")
    wanted, found = min(k, index.count() - 1), []
    for reach in range(model.reach, BITS + 1):
        found.append(staged(look_up(index, asked, reach, k).distinct(), "vectors-found"))
        enough = found[-1].groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= wanted)
        asked = asked.join(enough, F.col("id") == F.col("query_id"), "left_anti")
        if not wanted or asked.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
