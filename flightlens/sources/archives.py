"""Raw ZIP archives of on-time CSV files, and the cleaning job over them.

Archives come as a table of their contents, or as a folder of files. A table's
archives are each opened once in one task. A folder's archives are read where
they lie, one member in a task: the members of all archives are checked first,
then those of the readable archives are parsed. Members are decompressed as
they are read, so no task holds a whole one.

Parsing emits three kinds of rows in one schema:

* ``record``     - one per CSV record after the header: the eleven kept
  fields as text, bound by header name, an empty field as NULL;
* ``member``     - one per CSV member;
* ``unreadable`` - one per archive that is not a ZIP or has a member that
  fails to decompress or fails its checksum (skipped whole).

Everything after that (cleaning, counting, file sizes, writing clean CSV
files) is plain Spark.
"""

from __future__ import annotations

import io
import zipfile
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions import csv_field
from flightlens.operators.ranking import running_total
from flightlens.schema import FLIGHT_COLUMNS, HEADER_FIELDS, HEADER_LINE
from flightlens.sources.files import csv_records, list_folder, open_file, read_csv_files, row_batches, spread
from flightlens.sources.messages import typed_flight_columns

PARSED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("length", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in FLIGHT_COLUMNS],
])
_PARSED = pa.schema([(f.name, pa.int64() if f.dataType == T.LongType() else pa.string()) for f in PARSED_SCHEMA])
_NOTHING = (None,) * len(FLIGHT_COLUMNS)


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.zip`` file (any case) below ``root``; columns as in ``list_folder``."""
    return list_folder(spark, root, ".zip")


def member_encoding(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str:
    """Read a member to its end, which raises if it is damaged, and tell whether it is UTF-8 or else Latin-1."""
    decoder = getincrementaldecoder("utf-8")()
    with archive.open(member) as data:
        while block := data.read(1 << 20):
            try:
                if decoder:
                    decoder.decode(block)
            except UnicodeDecodeError:
                decoder = None
    try:
        if decoder:
            decoder.decode(b"", final=True)
            return "utf-8-sig"
    except UnicodeDecodeError:
        pass
    return "latin-1"  # gives every byte a character


def member_rows(archive: zipfile.ZipFile, path: str, member: zipfile.ZipInfo, encoding: str) -> Iterator[tuple]:
    """The rows of a CSV member, its records bound by its own header; a column that it lacks is NULL."""
    index: list[int | None] | None = None
    count = 0
    with archive.open(member) as data:
        for record in csv_records(io.TextIOWrapper(data, encoding, newline="\n")):
            if not record:
                continue
            if index is None:
                index = [record.index(name) if name in record else None for name in HEADER_FIELDS]
                continue
            count += 1
            yield "record", path, member.filename, count, None, *((record[i] or None) if i is not None and i < len(record) else None for i in index)
    yield "member", path, member.filename, None, None, *_NOTHING


def _is_csv(member: zipfile.ZipInfo) -> bool:
    return member.filename.lower().endswith(".csv")


def _stored_rows(archives: Iterable[tuple[str, int, bytes]]) -> Iterator[tuple]:
    """The rows of archives given by path, length and content."""
    for path, length, content in archives:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            encodings = [(member, member_encoding(archive, member)) for member in archive.infolist()]
        except Exception:
            yield "unreadable", path, None, None, length, *_NOTHING
            continue
        for member, encoding in encodings:
            if _is_csv(member):
                yield from member_rows(archive, path, member, encoding)


def _parse_stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return row_batches(_stored_rows(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))), _PARSED)


def _list_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each member of an archive, by its place; a file that is no archive has one without a place."""
    for frame in frames:
        for folder, path, length in zip(frame["folder"], frame["path"], frame["length"]):
            try:
                with open_file(folder, path) as file, zipfile.ZipFile(file) as archive:
                    places = pd.array(range(len(archive.infolist())), "Int64")
            except Exception:
                places = pd.array([None], "Int64")
            yield pd.DataFrame({"folder": folder, "path": path, "length": length, "place": places}, range(len(places)))


def _check_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The encoding of each member, or none if it can't be read, and whether it is a CSV file."""
    for frame in frames:
        encodings, csv = [], []
        for folder, path, place in zip(frame["folder"], frame["path"], frame["place"]):
            encoding, is_csv = None, False
            try:
                with open_file(folder, path) as file, zipfile.ZipFile(file) as archive:
                    member = archive.infolist()[int(place)]
                    encoding, is_csv = member_encoding(archive, member), _is_csv(member)
            except Exception:
                pass  # counted as unreadable
            encodings.append(encoding)
            csv.append(is_csv)
        yield frame.assign(encoding=encodings, csv=csv)


def _parse_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if not row["readable"]:
                yield "unreadable", row["path"], None, None, row["length"], *_NOTHING
                continue
            with open_file(row["folder"], row["path"]) as file, zipfile.ZipFile(file) as archive:
                yield from member_rows(archive, row["path"], archive.infolist()[row["place"]], row["encoding"])

    return row_batches(rows(), _PARSED)


def parse_archives(archives: DataFrame) -> DataFrame:
    """Emit the record, member and unreadable rows of archives (see the module docstring).

    ``archives`` has path, length and content, or is a ``list_archives`` of a folder.
    """
    if "content" in archives.columns:
        return archives.select("path", "length", "content").mapInArrow(_parse_stored, PARSED_SCHEMA)
    total = archives.agg(F.sum("length")).first()[0] or 0
    known = "folder string, path string, length long, place long"
    members = spread(spread(archives, total).select("folder", "path", "length").mapInPandas(_list_members, known), total)
    checked = members.mapInPandas(_check_members, f"{known}, encoding string, csv boolean")
    # One row for each member of an archive, never its records.
    of_archive = Window.partitionBy("path")
    judged = checked.withColumn("readable", F.bool_and(F.col("encoding").isNotNull()).over(of_archive)).withColumn(
        "first", F.row_number().over(of_archive.orderBy("place")) == 1)
    wanted = judged.where(F.when(F.col("readable"), F.col("csv")).otherwise(F.col("first")))
    return spread(wanted, total).mapInArrow(_parse_members, PARSED_SCHEMA)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """The record and member rows of unpacked CSV files (a ``list_folder``), parsed in splits.

    The folder of a file stands for the archive, and its name for the member. A header that
    lacks a kept field is an error that names file and column. record_no
    ascends within a file.
    """
    folder, name = F.regexp_extract("path", "^(?s)(?:(.*)/)?([^/]*)$", 1), F.regexp_extract("path", "^(?s)(?:(.*)/)?([^/]*)$", 2)
    named = [folder.alias("archive_path"), name.alias("member")]
    nothing = F.lit(None)
    records = read_csv_files(files, FLIGHT_COLUMNS, HEADER_FIELDS).select(
        F.lit("record").alias("kind"), *named, (F.col("place") + 1).alias("record_no"), nothing.cast("long").alias("length"),
        *(F.nullif(F.col(c), F.lit("")).alias(c) for c in FLIGHT_COLUMNS))
    members = files.where("length > 0").select(
        F.lit("member").alias("kind"), *named, nothing.cast("long").alias("record_no"), nothing.cast("long").alias("length"), *(nothing.cast("string").alias(c) for c in FLIGHT_COLUMNS))
    return records.unionByName(members)


def archive_rows(parsed: DataFrame) -> DataFrame:
    """Every CSV record bound by header name, empty kept fields as NULL.

    Columns: archive_path, member, the eleven fields as text.
    """
    return parsed.where(F.col("kind") == "record").select("archive_path", "member", *FLIGHT_COLUMNS)


def is_clean() -> F.Column:
    """True for a record with none of the eleven kept fields empty."""
    complete = F.col("kind") == "record"
    for c in FLIGHT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return complete


def clean_rows(parsed: DataFrame, keep_order: bool = False) -> DataFrame:
    """Records with none of the eleven kept fields empty; no trimming, no
    de-duplication. ``keep_order`` keeps the record number for writing."""
    extra = ["record_no"] if keep_order else []
    return parsed.where(is_clean()).select(
        "archive_path", "member", *extra, *FLIGHT_COLUMNS
    )


def archive_flights(parsed: DataFrame) -> DataFrame:
    """The kept records typed as flight rows, the input the questions take:
    numbers and dates that do not parse, and NaN, become NULL; text stays as
    written. Columns: archive_path, member, then the eleven flight columns."""
    return clean_rows(parsed).select("archive_path", "member", *typed_flight_columns())


def unreadable_archives(parsed: DataFrame) -> DataFrame:
    """Archives skipped because they cannot be read. Columns: path, length."""
    return parsed.where(F.col("kind") == "unreadable").select(
        F.col("archive_path").alias("path"), "length"
    )


def member_inventory(parsed: DataFrame) -> DataFrame:
    """Per CSV member: records after the header and records kept by cleaning.

    Columns: archive_path, member, data_rows, kept_rows.
    """
    return parsed.where(F.col("member").isNotNull()).groupBy("archive_path", "member").agg(
        F.count_if(F.col("kind") == "record").alias("data_rows"),
        F.count(F.when(is_clean(), 1)).alias("kept_rows"),
    )


def clean_line(prefix: str = "") -> F.Column:
    """A clean record as one CSV line (without line end): the eleven values in
    file order, quoted only when they hold a comma, quote, CR or LF."""
    return F.concat_ws(",", *[csv_field(f"{prefix}{c}") for c in FLIGHT_COLUMNS])


def clean_file_sizes(parsed: DataFrame) -> DataFrame:
    """Bytes of each clean CSV file and a running total in (archive_path,
    member) order. A file is the header line and one line per kept record,
    every line ending in CR LF, UTF-8.

    Columns: archive_path, member, bytes, running_bytes.
    """
    header_bytes = len(HEADER_LINE.encode("utf-8")) + 2
    body = F.sum(F.when(is_clean(), F.octet_length(clean_line()) + 2).otherwise(0))
    sizes = parsed.where(F.col("member").isNotNull()).groupBy("archive_path", "member").agg(
        (body + header_bytes).cast("long").alias("bytes")
    )
    return running_total(sizes, ["archive_path", "member"], "bytes", "running_bytes")


def archive_accounts(archives: DataFrame, parsed: DataFrame) -> DataFrame:
    """What cleaning made of each archive, those without CSV members included.

    Columns: path, readable, csv_files, kept_rows, dropped_rows, clean_bytes.
    """
    size = F.when(is_clean(), F.octet_length(clean_line()) + 2).when(F.col("kind") == "member", len(HEADER_LINE.encode("utf-8")) + 2)
    counted = {
        "csv_files": F.count_if(F.col("kind") == "member"),
        "kept_rows": F.count_if(is_clean()),
        "dropped_rows": F.count_if(F.col("kind") == "record") - F.count_if(is_clean()),
        "clean_bytes": F.sum(size),
    }
    found = parsed.groupBy(F.col("archive_path").alias("path")).agg(
        F.bool_or(F.col("kind") == "unreadable").alias("unreadable"), *(value.alias(name) for name, value in counted.items()))
    return archives.select("path").join(found, "path", "left").select(
        "path", (~F.coalesce("unreadable", F.lit(False))).alias("readable"), *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counted))


def clean_file_name() -> F.Column:
    """A folder-safe name for the clean file of a member: the last 100
    characters of archive path and member joined, every character outside [A-Za-z0-9._-] replaced by '_',
    then the first 16 hex digits of the SHA-256 of the exact (path, member),
    so that paths differing only in replaced characters never share a file."""
    joined = F.concat_ws("__", F.col("archive_path"), F.col("member"))
    exact = F.sha2(F.concat_ws("\u0000", F.col("archive_path"), F.col("member")), 256)
    return F.concat(F.regexp_replace(F.substring(joined, -100, 100), r"[^A-Za-z0-9._-]", "_"), F.lit("-"), F.substring(exact, 1, 16))


def write_clean_csv(parsed: DataFrame, path: str) -> None:
    """Write one clean CSV file per CSV member: the eleven-name header, then
    the kept records in the member's order, every line ending in CR LF.

    Lines are formatted by the same expressions that ``clean_file_sizes``
    measures and written verbatim (the CSV writer's own quoting is off), so
    the files hold exactly the reported bytes, and a member whose records
    were all dropped still gets its header-only file. Rows are shuffled by
    member so each file is written by one task; the output folder has one
    ``source_file=<name>`` folder per member.
    """
    records = clean_rows(parsed, keep_order=True).select(
        "archive_path", "member", "record_no", clean_line().alias("line")
    )
    headers = parsed.where(F.col("kind") == "member").select(
        "archive_path", "member", F.lit(0).cast("long").alias("record_no"), F.lit(HEADER_LINE).alias("line")
    )
    lines = records.unionByName(headers).withColumn("source_file", clean_file_name())
    out = lines.repartition("source_file").sortWithinPartitions("source_file", "record_no")
    (
        out.select("source_file", "line")
        .write.mode("errorifexists")
        .partitionBy("source_file")
        .option("header", "false")
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("escapeQuotes", "false")
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
