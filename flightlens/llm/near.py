"""Near copies of documents: all pairs whose word shingles have a Jaccard similarity of 0.8 or more.

Texts with equal shingles count as one. Pairs that share a band of MinHash
values are candidates. Their remaining values are compared a few at a time,
and a pair is dropped once its posterior probability of being similar enough
falls below a tolerance. What survives joins documents into small clusters,
within which every pair is verified on the shingles themselves. Large groups
are split into blocks that meet two by two, and only counts and one link for
each document leave a block, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.staging import staged
from flightlens.llm.words import hash_words, mix, slices

SHINGLE = 5
BANDS, ROWS = 32, 5
CHUNK = 16
BLOCK = 1024
BLOCK_SHINGLES = 2_000_000
_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(6).integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all texts and the bounds of each text's own.

    A text of fewer than five words is one shingle; one without words is
    compared as it is written.
    """
    words = hash_words(texts)
    counts = np.diff(words.bounds)
    padded = np.r_[words.hashes, np.zeros(SHINGLE, np.uint64)]
    n = len(words.hashes)
    runs = mix(sum((padded[k : k + n] * _PLACES[k] for k in range(SHINGLE)), np.zeros(n, np.uint64)))
    ends = np.repeat(words.bounds[1:], counts)
    found = runs[np.arange(n) + SHINGLE <= ends]
    bounds = np.r_[0, np.cumsum(np.maximum(counts - SHINGLE + 1, 0))]
    short = np.flatnonzero(counts < SHINGLE)
    if len(short):
        whole = []
        for t in short:
            own = words.hashes[words.bounds[t] : words.bounds[t + 1]]
            raw = words.data[words.offsets[t] : words.offsets[t + 1]].tobytes()
            whole.append(int((own * _PLACES[: len(own)]).sum(dtype=np.uint64)) if len(own) else int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest()))
        found = np.insert(found, bounds[short], mix(np.array(whole, np.uint64)))
        bounds = np.r_[0, np.cumsum(np.maximum(counts - SHINGLE + 1, 1))]
    return found, bounds


def _set_key(own: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set of shingles."""
    return int(own.sum(dtype=np.uint64).view(np.int64)), int(mix(own ^ _PLACES[0]).sum(dtype=np.uint64).view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found, bounds = shingles(part.column("text"))
            sets = [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:])]
            keys = np.array([_set_key(own) for own in sets])
            values = np.stack([np.minimum.reduceat(found * a + b, bounds[:-1]) for a, b in _SEEDS.T])
            bands = values.reshape(BANDS, ROWS, -1)
            key = np.arange(BANDS, dtype=np.uint64)[:, None]
            for row in range(ROWS):
                key = mix((key + bands[:, row]) * _SEEDS[0, row])
            signature = (mix(values) >> np.uint64(48)).astype(np.uint16).T.tobytes()
            width, offsets = 2 * BANDS * ROWS, np.arange(len(part) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").cast(pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array([len(own) for own in sets], pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets * width), pa.py_buffer(signature)]),
                pa.ListArray.from_arrays(pa.array(offsets * BANDS), pa.array(key.T.ravel().view(np.int64))),
            ], ["doc_id", "key1", "key2", "size", "signature", "bands"])


def least_matches(threshold: float, tolerance: float, step: int = CHUNK, total: int = BANDS * ROWS) -> dict[int, int]:
    """After each number of compared values, the fewest matches that keep a pair.

    With a uniform prior, the chance that the similarity reaches
    ``threshold`` after m matches in n values is that of at most m successes
    in n + 1 draws of probability ``threshold``.
    """
    bounds = {}
    for n in range(step, total + 1, step):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        bounds[n] = m
    return bounds


def likely_pairs(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, bounds: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (a, b) of rows of ``signatures``, those that survive every comparison."""
    matches, done = np.zeros(len(a), np.int64), 0
    for n, least in bounds.items():
        matches += (signatures[a, done:n] == signatures[b, done:n]).sum(1)
        alive = matches >= least
        a, b, matches, done = a[alive], b[alive], matches[alive], n
        if not len(a):
            break
    return a, b


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the first node of its component under the links (a, b)."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if not (x != y).any():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from sorted batches, with the bounds of the groups."""

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(len(table) - 1, 0), bool)
        for name in columns:
            values = table.column(name).to_numpy()
            new |= values[1:] != values[:-1]
        return np.r_[0, np.flatnonzero(new) + 1, len(table)]

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        cuts = bounds(table)
        rest = table.slice(cuts[-2]) if len(table) else None
        if len(cuts) > 2:
            yield table.slice(0, cuts[-2]), cuts[:-1]
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def _blocks(rows: DataFrame, key: str, member: str, blocks: Column) -> DataFrame:
    """Deal the members of each group to blocks, and each block to its meetings with all blocks of the group.

    A meeting (one, two) of different blocks compares members of ``side`` 0
    with those of side 1 only; a block meets itself once.
    """
    dealt = rows.withColumn("blocks", blocks.cast("int")).withColumn("own", F.pmod(F.xxhash64(F.lit(3), member), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other")).withColumn("side", (F.col("own") > F.col("other")).cast("int"))
    groups = [key, "one", "two"]
    return met.drop("blocks", "own", "other").repartition(*groups).sortWithinPartitions(*groups)


def _link_survivors(threshold: float, tolerance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = least_matches(threshold, tolerance)
        for table, cuts in whole_groups(batches, ["band", "one", "two"]):
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(table), -1)
            within = (table.column("one").to_numpy() == table.column("two").to_numpy())
            side, end = table.column("side").to_numpy(), np.repeat(cuts[1:], np.diff(cuts))
            first, second, at, gap = [], [], np.arange(len(table)), 1
            while len(at := at[at + gap < end[at]]):
                meets = at[within[at] | (side[at] != side[at + gap])]
                a, b = likely_pairs(signatures, meets, meets + gap, bounds)
                first.append(a)
                second.append(b)
                gap += 1
            if first:
                root = roots(len(table), np.concatenate(first), np.concatenate(second))
                linked = np.flatnonzero(root != np.arange(len(table)))
                ids = table.column("doc").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its set of shingles, if that is the set which the row stands for."""
    for batch in batches:
        for part in slices(batch, "text"):
            found, bounds = shingles(part.column("text"))
            sets = [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:])]
            wanted = zip(part.column("key1").to_pylist(), part.column("key2").to_pylist())
            right = pa.array([_set_key(own) == key for own, key in zip(sets, wanted)])
            lists = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum([len(own) for own in sets])], np.concatenate(sets).view(np.int64)).cast(pa.list_(pa.int64()))
            kept = part.drop_columns(["text", "key1", "key2"])
            yield pa.RecordBatch.from_arrays([*kept.columns, lists], [*kept.schema.names, "shingles"]).filter(right)


def _similar(lists: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, as a square matrix."""
    sizes = np.array([len(own) for own in lists])
    owner = np.repeat(np.arange(len(lists)), sizes)
    values, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1
    at = np.flatnonzero(times[place] > 1)
    owner, place = owner[at], common[place[at]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(lists), len(lists)), np.float32)
    width = max(4_000_000 // len(lists), 1)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [low, low + width])
        member = np.zeros((len(lists), int(place[b - 1]) - low + 1), np.float32)
        member[owner[a:b], place[a:b] - low] = 1
        shared += member @ member.T
    shared = shared.astype(float)
    return shared / (sizes[:, None] + sizes[None, :] - shared) >= threshold


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["component", "one", "two"]):
            ids, copies, side = (table.column(name).to_numpy() for name in ("doc", "copies", "side"))
            cross = table.column("one").to_numpy() != table.column("two").to_numpy()
            sets = table.column("shingles").combine_chunks()
            starts, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
            out: list[tuple] = []
            for a, b in zip(cuts, cuts[1:]):
                # Repeated rows of one document count once.
                at = a + np.unique(ids[a:b], return_index=True)[1]
                linked = _similar([flat[starts[t] : starts[t + 1]] for t in at], threshold)
                np.fill_diagonal(linked, False)
                if cross[a]:
                    linked &= side[at][:, None] != side[at][None, :]
                root = roots(len(at), *np.nonzero(np.triu(linked)))
                out.append((ids[at], linked @ copies[at], ids[at][root]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "links", "b"])

    return run


def near_groups(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-8) -> DataFrame:
    """For every row of ``documents`` (doc_id, text): doc_id, class_id and links.

    links counts the other rows whose similarity is ``threshold`` or more.
    Rows joined by links, directly or through others, form a class, named by
    its smallest doc_id. Capitals and punctuation do not count; a null text
    equals an empty one. A row with a null doc_id has a null class and no
    links. ``threshold`` should be 0.7 or more: candidates below are missed.
    """
    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sketches = staged(known.mapInArrow(_sketch, "doc_id long, key1 long, key2 long, size long, signature binary, bands array<long>"), "sketches")
    sets = staged(sketches.groupBy("key1", "key2").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.first("size").alias("size"),
                                                       F.first("signature").alias("signature"), F.first("bands").alias("bands")), "sets")
    members = sets.select("doc", F.explode("bands").alias("band"))
    # Counts are written before they meet what they count, so that Spark can deal a common band or a large cluster to many tasks.
    shared = staged(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    met = members.join(shared, "band").join(sets.select("doc", "signature"), "doc")
    pairs = _blocks(met.select("band", "doc", "signature", "n"), "band", "doc", F.ceil(F.col("n") / BLOCK)).drop("n")
    clusters = connected_components(pairs.mapInArrow(_link_survivors(threshold, tolerance), "a long, b long")).withColumnRenamed("node", "doc")
    clustered = staged(sets.select("doc", "key1", "key2", "copies", "size").join(clusters, "doc"), "clusters")
    sizes = staged(clustered.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("n")), "cluster-sizes")
    # The clustered documents grow with the table, so they are never broadcast to its texts.
    texts = known.join(clustered.join(sizes, "component").hint("merge"), F.col("doc_id") == F.col("doc")).select("component", "doc", "copies", "n", "key1", "key2", "text")
    listed = texts.mapInArrow(_shingle_sets, "component long, doc long, copies long, n long, shingles array<long>")
    checked = staged(_blocks(listed, "component", "doc", F.col("n")).drop("n").mapInArrow(_verify(threshold), "a long, links long, b long"), "links")
    classes = connected_components(checked).select(F.col("node").alias("a"), "component")
    links = checked.groupBy("a").agg(F.sum("links").alias("links")).join(classes, "a", "left")
    named = sets.select("key1", "key2", "doc", "copies").join(links, F.col("doc") == F.col("a"), "left").select(
        "key1", "key2", F.coalesce("component", "doc").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    nameless = documents.where(F.col("doc_id").isNull()).select(F.col("doc_id").cast("long"), F.lit(None).cast("long"), F.lit(0).cast("long"))
    return sketches.select("doc_id", "key1", "key2").join(named, ["key1", "key2"]).select("doc_id", "class_id", "links").union(nameless)


def drop_near_copies(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows that name their class of near copies, and those with a null doc_id, with all their columns."""
    dropped = near_groups(documents, threshold).where("doc_id <> class_id").select("doc_id").distinct()
    return documents.join(dropped.hint("merge"), "doc_id", "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
