"""The language of a text, told by which languages know its n-grams.

Every language has a Bloom filter of the n-grams in its texts. The filters
are bit-sliced: one row of bits for each slot, one bit for each language, so
an n-gram is looked up once for all languages and the rows of its slots,
combined by AND, name all languages that hold it. A text counts the n-grams
that each language knows, less those expected by chance from a filter as full
as that language's, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.staging import staged
from flightlens.llm.words import slices

UNKNOWN = "und"
SLOTS_LOG2 = 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
# Small letters stay, capitals become small; other ASCII characters are gaps. Bytes beyond ASCII belong to letters.
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[:65] = _PLAIN[91:97] = _PLAIN[123:128] = 32


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes of the texts in small letters, as 32-bit numbers, and the bounds of each text's own.

    Each text begins and ends with a gap; neighbouring gaps are one.
    """
    gap, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    padded = pc.binary_join_element_wise(gap, pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), none)), gap, none)
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset : padded.offset + len(padded) + 1]
    plain = _PLAIN[np.frombuffer(padded.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    kept = plain != 32
    kept[1:] |= kept[:-1].copy()
    kept[offsets[:-1]] = True
    plain, ends = plain[kept], np.r_[0, np.cumsum(kept)][offsets]
    if len(plain) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
    runs = plain[:-3] | plain[1:-2] << np.uint32(8) | plain[2:-1] << np.uint32(16) | plain[3:] << np.uint32(24)
    inside = np.ones(len(plain), bool)
    for back in (1, 2, 3):  # runs that would reach into the next text
        inside[np.maximum(ends[1:] - back, 0)] = False
    bounds, inside = np.r_[0, np.cumsum(inside)][ends], inside[: len(runs)]
    return runs[inside], bounds


def slots(grams: np.ndarray) -> np.ndarray:
    """The three slots of each n-gram."""
    return ((grams.astype(np.uint64) + np.uint64(1)) * _ODD[:, None] >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Names of the languages, and for eight languages at a time one byte for each slot."""

    languages: list[str]
    rows: np.ndarray

    def counts(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and language, the estimated number of n-grams that the language knows."""
        places, known = slots(grams), []
        for rows in self.rows:
            hits = rows[places[0]] & rows[places[1]] & rows[places[2]]
            for bit in range(8):
                set_bit = np.uint8(1 << bit)
                chance = np.count_nonzero(rows & set_bit) ** 3 / len(rows) ** 3
                found = np.diff(np.r_[0, np.cumsum(hits & set_bit != 0)][bounds])
                known.append((found - chance * np.diff(bounds)) / max(1 - chance, 1e-9))
        return np.stack(known[: len(self.languages)], 1)


def fit_languages(documents: DataFrame, label: str = "lang", per_language: int = 5_000, least_share: float = 0.2, least_texts: int = 3) -> LanguageFilters:
    """Build the filters from ``documents`` (doc_id, text and the column ``label``).

    About ``per_language`` texts of each language are read at most, chosen by a
    hash of doc_id. Labels may be wrong now and then, and texts quote other
    languages: so a language holds an n-gram only if it occurs in
    ``least_texts`` of its texts (or in all, if fewer) and in at least ``least_share``
    times the share of texts that hold it in the language that uses it most.
    Rows without a label are left out.
    """
    labelled = documents.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("language"), "text")
    texts_of = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    languages = sorted(texts_of, key=lambda name: (-texts_of[name], name))
    if not languages:
        return LanguageFilters([], np.zeros((0, 1 << SLOTS_LOG2), np.uint8))
    number = F.create_map(*(F.lit(x) for k, name in enumerate(languages) for x in (name, k)))[F.col("language")]
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, per_language / texts_of[name]))))[F.col("language")]
    chosen = labelled.where(F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), F.lit(0)) < share * (1 << 30))
    sample = staged(chosen.select(number.alias("language"), "text"), "language-texts")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, bounds = ngrams(part.column("text"))
                owner = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(bounds))
                once = np.unique(owner << np.uint64(32) | grams)
                language = part.column("language").to_numpy().astype(np.uint64)[(once >> np.uint64(32)).astype(np.int64)]
                pairs, texts = np.unique(language << np.uint64(32) | (once & np.uint64(0xFFFFFFFF)), return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array((pairs >> np.uint64(32)).astype(np.int32)), pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(texts)], ["language", "gram", "texts"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.tile(batch.column("language").to_numpy(), 3)
            yield pa.RecordBatch.from_arrays([
                pa.array(slots(batch.column("gram").to_numpy()).ravel()), pa.array(language // 8), pa.array(1 << language % 8)], ["slot", "eight", "bits"])

    read = {r["language"]: r["n"] for r in sample.groupBy("language").agg(F.count("*").alias("n")).collect()}
    of = F.create_map(*(F.lit(x) for k, n in read.items() for x in (k, n)))[F.col("language")]
    uses = sample.mapInArrow(present, "language int, gram long, texts long").groupBy("language", "gram").agg(F.sum("texts").alias("texts"))
    uses = staged(uses.select("language", "gram", "texts", (F.col("texts") / of).alias("share")).where(F.col("texts") >= F.least(F.lit(least_texts), of)), "language-ngrams")
    most = uses.groupBy("gram").agg(F.max("share").alias("most"))
    held = uses.join(most, "gram").where(F.col("share") >= least_share * F.col("most")).select("language", "gram")
    # At most one row for each slot and eight languages reaches the driver.
    found = held.mapInArrow(placed, "slot long, eight int, bits int").groupBy("slot", "eight").agg(F.bit_or("bits").alias("bits")).toArrow()
    rows = np.zeros((-(-len(languages) // 8), 1 << SLOTS_LOG2), np.uint8)
    rows[found["eight"].to_numpy(), found["slot"].to_numpy()] = found["bits"].to_numpy()
    return LanguageFilters(languages, rows)


def tell_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, language, score) of every row of ``documents`` (doc_id, text), read as whole texts.

    score is the share of the text's n-grams that its language knows. Ties,
    such as texts too short to hold an n-gram, go to the language with more
    texts in training. A null text, one without a letter, and every text if no
    language was learned, have the language ``und`` and the score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if filters.languages:
                    grams, bounds = ngrams(text)
                    known = filters.counts(grams, bounds)
                    best = known.argmax(1)
                    names[lettered] = np.array(filters.languages, object)[best[lettered]]
                    score = np.where(lettered, np.clip(known.max(1) / np.maximum(np.diff(bounds), 1), 0, 1), 0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "language", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, language string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that training leaves for evaluation."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the tags of three quarters of them.

    Returns doc_id, held_out (its tag was not used), lang_pred and score.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    told = tell_languages(documents, fit_languages(documents.where(~held_out())))
    return told.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")
