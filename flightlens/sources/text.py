"""Text formats results are exchanged in.

* Result lines: ``k1:k2<TAB>value`` per row, the format of the ranked reports
  and of the per-route mean delays.
* Ctrl-A export: fields separated by the byte 0x01 with the composite key
  ``col_id`` first, the format a typed staging table is loaded from.

Writers go through Spark's text and CSV sources, so files land on any file
system Spark can write, in parallel. They refuse a path that already exists
rather than replace what is there. Ctrl-A exports are gzip files, which loaders
read like plain text: an export repeats its keys in every line and shrinks to a
small part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CTRL_A = "\x01"

# A gzip file is read by one task, so an export is cut into files of this many lines.
LINES_PER_FILE = 4_000_000
# Lines repeat parts of those just before them, which longer searches don't find any better: higher levels take
# twice the time for files that are no smaller.
GZIP_LEVEL = "FOUR"


def result_line(keys: Sequence[str | Column], value: Column) -> Column:
    """``k1:k2<TAB>value``; ``value`` must already be text."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat(F.concat_ws(":", *key_cols), F.lit("\t"), value)


def write_lines(lines: DataFrame, path: str, order: Sequence[str] | None = None) -> None:
    """Write the ``line`` column as text files without header or quoting.

    With ``order`` the rows are sorted first; the part files then hold the
    lines in that order, file after file.
    """
    out = lines.orderBy(*order) if order else lines
    out.select("line").write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines back as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_result_lines(
    lines: DataFrame, key_names: Sequence[str], value_name: str, value_type: T.DataType
) -> DataFrame:
    """Typed rows from ``k1:k2<TAB>value`` lines."""
    parts = F.split(F.col("line"), "\t", 2)
    keys = F.split(parts.getItem(0), ":", len(key_names))
    return lines.select(
        *[keys.getItem(i).alias(k) for i, k in enumerate(key_names)],
        parts.getItem(1).cast(value_type).alias(value_name),
    )


def ctrl_a_line(fields: Sequence[Column]) -> Column:
    """Text fields joined by the byte 0x01. A NULL field is written empty."""
    return F.concat_ws(CTRL_A, *[F.coalesce(f, F.lit("")) for f in fields])


def write_ctrl_a(df: DataFrame, fields: Sequence[Column], path: str) -> None:
    """Write one Ctrl-A separated line per row, without header or quoting, as gzip files."""
    lines = df.select(ctrl_a_line(fields).alias("line"))
    options = {"maxRecordsPerFile": LINES_PER_FILE, "zlib.compress.level": GZIP_LEVEL}
    lines.write.mode("errorifexists").options(**options).text(path, compression="gzip")


def read_ctrl_a(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows from Ctrl-A separated text, fields bound by position.

    Quoting is switched off (an empty quote setting) so that every byte
    between separators is data;
    an empty field reads as NULL.
    """
    return (
        spark.read.schema(schema)
        .option("sep", CTRL_A)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
