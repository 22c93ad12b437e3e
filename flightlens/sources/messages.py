"""The flight topic: one CSV line of the eleven flight fields per message.

Parsing is a pure column expression (``from_csv`` plus ``try_`` casts), so it
runs unchanged on a batch DataFrame of stored messages and on a streaming
DataFrame read from Kafka or from a folder standing in for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import parsed_date, parsed_int, parsed_number
from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_TEXT_SCHEMA, HEADER_FIELDS

# CSV rules of a message: comma-separated, double quotes enclose a field and a
# doubled quote inside is a quote; an empty field is NULL; missing trailing
# fields are NULL and extra fields are ignored.
CSV_LINE_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "nullValue": ""}

# The first eleven fields of a longer line; the rest is cut off, since the CSV
# parser fails on very many columns. Quoted fields may hold commas.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
FLIGHT_FIELDS_PATTERN = f"^({_FIELD}(?:,{_FIELD}){{{len(FLIGHT_COLUMNS) - 1}}}),(?s:.*)$"

_TYPED = {
    "day_of_week": parsed_int,
    "flight_date": parsed_date,
    "dep_delay": parsed_number,
    "arr_delay": parsed_number,
    "flights": parsed_number,
}


def typed_flight_columns(prefix: str = "") -> list[Column]:
    """The eleven text fields (under ``prefix``) typed as flight columns.

    Numbers that do not parse, and NaN, become NULL; dates must be valid
    yyyy-mm-dd; text columns keep their exact value.
    """
    cols = []
    for name in FLIGHT_COLUMNS:
        text = F.col(f"{prefix}{name}")
        cols.append((_TYPED[name](text) if name in _TYPED else text).alias(name))
    return cols


def parse_flight_lines(df: DataFrame, value_col: str = "msg_value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flight rows from CSV lines, header lines (first field exactly
    ``DayOfWeek``) dropped; every other line gives one row, even when all of
    its fields are bad.
    """
    line = F.regexp_replace(F.col(value_col), FLIGHT_FIELDS_PATTERN, "$1")
    fields = F.from_csv(line, FLIGHT_TEXT_SCHEMA.simpleString(), CSV_LINE_OPTIONS)
    parsed = df.select(*keep, fields.alias("f"))
    return parsed.where(~F.col("f.day_of_week").eqNullSafe(HEADER_FIELDS[0])).select(
        *keep, *typed_flight_columns("f.")
    )


def flight_messages_to_rows(messages: DataFrame) -> DataFrame:
    """The typed flight rows of stored or streamed messages, keyed by
    (topic_partition, msg_offset). Message keys are ignored."""
    return parse_flight_lines(messages, "msg_value", keep=("topic_partition", "msg_offset"))
