"""Packing of tokenised documents into training sequences.

Documents keep the order in which the table holds them and form one stream
of tokens, each document closed by an end token. The stream is cut into
sequences. Cuts belong at the ends of documents or sentences: a dynamic
program over these places finds the cuts with the least padding plus
penalties for truncated documents, with a monotone queue over the places that
a sequence can start from. Sequences whose length is a power of two need no
padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.words import slices

# The split pattern of the byte-level vocabulary and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """A byte-level tokenizer, from its rank file and its JSON file; ``ends`` tells which ids end a sentence."""

    def __init__(self, vocabulary: str):
        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ends = np.zeros(max([*ranks.values(), *SPECIAL.values()]) + 1, bool)
        self.ends[[rank for token, rank in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.patient = tokenizers.Tokenizer.from_file(f"{vocabulary}.json")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # it gives up on very long runs of blanks
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)


def _encoder(vocabulary: str) -> Encoder:
    """The tokenizer, loaded once for each worker process."""
    if vocabulary not in _ENCODERS:
        _ENCODERS[vocabulary] = Encoder(vocabulary)
    return _ENCODERS[vocabulary]


def choose_cuts(places: list[int], penalties: list[float], size: int) -> list[int]:
    """Where to end the sequences, given ascending places with the penalty of a cut there.

    The last place must end a sequence. Neighbouring places, and 0 and the
    first, are at most ``size`` apart. The result has the least sum of padding
    and penalties. Padding fills a sequence up to ``size``, unless its length
    is a power of two.
    """
    unpadded = [1 << k for k in range(size.bit_length())]
    # The value of a place is the least cost up to there plus the place itself. A padded
    # sequence costs size - length, so its end has the value of its start plus size.
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, -1)])
    reached = {0: (0.0, -1)}
    came = []
    for k, (place, penalty) in enumerate(zip(places, penalties)):
        while place - queue[0][1] > size:
            queue.popleft()
        value, start = queue[0][0] + size, queue[0][2]
        for length in unpadded:
            earlier = reached.get(place - length)
            if earlier and earlier[0] + length < value:
                value, start = earlier[0] + length, earlier[1]
        value += penalty
        came.append(start)
        reached[place] = value, k
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, k))
    cuts, k = [], len(places) - 1
    while k >= 0:
        cuts.append(places[k])
        k = came[k]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, doc_ends: np.ndarray, size: int, sentence_cost: float, word_cost: float) -> tuple[list[int], list[float]]:
    """Places to cut: document ends, sentence ends and, within long sentences, every sixteenth of a sequence."""
    is_end = ends[ids]
    is_end[doc_ends - 1] = True
    places = np.flatnonzero(is_end) + 1
    gaps = np.diff(places, prepend=0)
    step = max(size // 16, 1)
    long = np.flatnonzero(gaps > step)
    inner = [np.arange(places[k] - gaps[k] + step, places[k], step) for k in long]
    cost = np.full(len(ids) + 1, word_cost)
    cost[places] = sentence_cost
    cost[doc_ends] = 0
    places = np.sort(np.concatenate([places, *inner]))
    return places.tolist(), cost[places].tolist()


def pack(documents: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0,
         sentence_cost: float = 2.0, word_cost: float = 24.0) -> DataFrame:
    """Cut all documents (doc_id, text) into pieces and place them in sequences of at most ``size`` tokens.

    Returns one row for each piece: doc_id, start (the document's tokens
    before it), length, ids_crc32 (of its little-endian 32-bit ids),
    doc_tokens (with the end token), sequence_id and offset in the sequence.
    ``vocabulary`` is the path of the tokenizer's files without their endings
    ``.tiktoken`` and ``.json``, readable on every executor.
    The costs are in tokens of padding: what a cut at a sentence end, or
    within a sentence, may save.

    A null or empty text is just its end token. Repeated rows are packed once
    each, and an empty table gives no pieces. Sequences never span two slices of the input, so memory is bounded
    and a repeated task gives the same rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [encoder.encode(text or "") for text in part.column("text").to_pylist()]
                end = np.array([end_id], np.uint32)
                ids = np.concatenate([piece for text in texts for piece in (text, end)]).astype("<u4", copy=False)
                lengths = np.array([len(text) + 1 for text in texts])
                doc_ends = np.cumsum(lengths)
                cuts = np.array(choose_cuts(*_places(ids, encoder.ends, doc_ends, size, sentence_cost, word_cost), size))
                stops = np.union1d(cuts, doc_ends)
                starts = np.r_[0, stops[:-1]]
                doc = np.searchsorted(doc_ends, starts, side="right")
                number = np.searchsorted(cuts, starts, side="right")
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())]
                columns = [starts - (doc_ends - lengths)[doc], stops - starts, np.array(sums), lengths[doc], sequence + number, starts - np.r_[0, cuts][number]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()).take(pa.array(doc)), *(pa.array(c.astype(np.int64)) for c in columns)],
                    [field.split()[0] for field in PIECES.split(", ")])
                sequence += len(cuts)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens; the tokenizer's folder defaults to TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(documents, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))
