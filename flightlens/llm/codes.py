"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The codebooks are refined in rounds, in which executors assign all vectors and
send back sums only. The nearest entry is found by Orchard's search: every
entry keeps the others in a list sorted by distance. A search walks the list of
the nearest entry found so far, jumps to the list of any nearer one, passes
over the entries it has visited, and stops where the list goes beyond twice the
current distance, since nothing further on can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.staging import staged

SCALE = 1024
STEP = 32
ROWS = 1024


class Codebook:
    """The entries for one part of the vectors, and for each the list of all by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.squares = entries, (entries**2).sum(1)
        apart = ((entries[:, None] - entries) ** 2).sum(-1)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.reach = np.take_along_axis(apart, self.lists, 1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row and its squared distance; ties go to the lower index."""
        rows, size, squares = np.arange(len(parts)), len(self.entries), (parts**2).sum(1)
        best, place = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        near = ((parts - self.entries[0]) ** 2).sum(1)
        visited = np.zeros((len(parts), size), bool)
        visited[:, 0] = True
        while len(rows):
            # The next entries of each row's list; twice a distance is four times its square.
            at = place[rows, None] + np.arange(STEP)
            on_list = best[rows, None], np.minimum(at, size - 1)
            listed = self.lists[on_list]
            within = (at < size) & (self.reach[on_list] <= 4 * near[rows, None])
            distance = squares[rows, None] + self.squares[listed] - 2 * np.matmul(self.entries[listed], parts[rows, :, None])[..., 0]
            distance[~within | visited[rows[:, None], listed]] = np.inf
            visited[rows[:, None], listed] |= within
            least = distance.min(1)
            entry = np.where(distance == least[:, None], listed, size).min(1)
            nearer = (least < near[rows]) | ((least == near[rows]) & (entry < best[rows]))
            jumping = rows[nearer]
            best[jumping], near[jumping] = entry[nearer], least[nearer]
            place[rows] += STEP
            place[jumping] = 0
            rows = rows[nearer | within[:, -1]]
        return best, near


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors, cut into parts: an array of rows, parts and components."""
    for batch in batches:
        for low in range(0, len(batch), ROWS):
            block = batch.slice(low, ROWS)
            yield block, block.column("vector").flatten().to_numpy().reshape(len(block), parts, -1)


def scaled_vectors(vectors: DataFrame, others: list[str]) -> DataFrame:
    """The rows whose embedding is complete and finite, with the columns ``others`` and vector, its components times SCALE rounded down."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            whole = pa.array(np.floor(lists.flatten().to_numpy() * SCALE))
            sizes = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), pa.ListArray.from_arrays(sizes, whole)], [*others, "vector"])

    rows = vectors.where(F.col("embedding").isNotNull() & finite).select(*others, numbers.alias("vector"))
    return rows.mapInArrow(scale, rows.schema)


def refine(rows: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Move each entry to the rounded-down mean of the parts that are nearest to it; unused entries stay."""
    size, width = books[0].entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more column counts the parts.
        sums = np.zeros((len(books), size, width + 1))
        for _, block in _blocks(batches, len(books)):
            for part, book in enumerate(books):
                code, _ = book.nearest(block[:, part])
                for k in range(width):
                    sums[part, :, k] += np.bincount(code, block[:, part, k], size)
                sums[part, :, width] += np.bincount(code, minlength=size)
        place = np.flatnonzero(np.repeat(sums[..., width] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    # One row for each component of each entry at most.
    found = rows.select("vector").mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(len(books) * size * (width + 1))
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(len(books), size, width + 1)
    used = sums[..., width:] > 0
    means = np.floor(sums[..., :width] / np.maximum(sums[..., width:], 1))
    return [Codebook(np.where(used[part], means[part], book.entries)) for part, book in enumerate(books)]


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[Codebook]]:
    """(vec_id, label, code, error) of the rows of ``vectors`` (vec_id, embedding, label), and the codebooks.

    code has the entry of each part as two hexadecimal digits; error is the sum
    of the squared distances. The codebooks start as the parts of the first
    ``entries`` vectors by vec_id. Vectors that are null or hold a null or
    non-finite component are left out, as are those of another length than
    most, and all if that length has no ``parts`` equal parts. Repeated rows
    count each time. Results are exact while sums of components and squared
    distances stay below 2**53.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hexadecimal digits name 1 to 256 entries")
    rows = staged(scaled_vectors(vectors, ["vec_id", "label"]), "scaled-vectors")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, label string, code string, error long"
    if length is None or not length["size"] or length["size"] % parts:
        return rows.sparkSession.createDataFrame([], schema), []
    rows = rows.where(F.size("vector") == length["size"])
    first = np.array([r["vector"] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()])
    books = [Codebook(part) for part in np.split(first, parts, axis=1)]
    for _ in range(rounds):
        books = refine(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches, parts):
            found = [book.nearest(block[:, part]) for part, book in enumerate(books)]
            text = np.stack([code for code, _ in found], 1).astype(np.uint8).tobytes().hex()
            codes = pa.array([text[k : k + 2 * parts] for k in range(0, len(text), 2 * parts)], pa.string())
            error = pa.array(np.minimum(sum(near for _, near in found), 2.0**62).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), batch.column("label").cast(pa.string()), codes, error], ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(encode, schema), books


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all components of all entries as decimal text."""
    return hashlib.sha256(",".join(str(int(x)) for book in books for x in book.entries.ravel()).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector in four parts, its error, the error of all vectors with its label, and the codebooks' digest."""
    codes, books = compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = staged(codes, "vector-codes")
    # Written before the join, so that Spark sees how small it is, or else can split a common label.
    labels = staged(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = codes.join(labels, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
