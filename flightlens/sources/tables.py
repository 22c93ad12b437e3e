"""Readers for the stored tables: flights, messages, archives, serving items.

Every reader selects the columns it names, so Parquet scans read only those
columns and filters written later reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, STORED_SCHEMAS
from flightlens.sources.files import list_folder, read_csv_files
from flightlens.sources.messages import typed_flight_columns

FLIGHT_RECORDS = "flight_records"
FLIGHT_MESSAGES = "flight_messages"
ARCHIVES = "archives"
CARRIER_ITEMS = "carrier_origin_items"
DEST_ITEMS = "dest_origin_items"
ROUTE_ITEMS = "route_delay_items"
LOOKUP_REQUESTS = "lookup_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table by name, read with its declared schema when it
    has one."""
    reader = spark.read
    if name in STORED_SCHEMAS:
        reader = reader.schema(STORED_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight records with the eleven typed flight columns."""
    return read_table(spark, tables_dir, FLIGHT_RECORDS).select(*FLIGHT_COLUMNS)


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean flight CSV files in nested folders, fields bound by position to the fixed schema.

    Every file that ends in ``.csv`` or ``.csv.gz``, in any case, counts; a large ``.csv`` file is parsed in several tasks.

    Header lines may appear anywhere (a file per source, concatenated files,
    replays). They parse as a row with NULL in every number and date and are
    dropped here; any other unparseable field becomes NULL and the queries
    drop a row only when they need that value.
    """
    text = read_csv_files(list_folder(spark, path, (".csv", ".csv.gz")), FLIGHT_COLUMNS)
    return text.where(~F.col("day_of_week").eqNullSafe("DayOfWeek")).select(
        *typed_flight_columns()
    )


__all__ = [
    "ARCHIVES",
    "CARRIER_ITEMS",
    "DEST_ITEMS",
    "FLIGHT_MESSAGES",
    "FLIGHT_RECORDS",
    "FLIGHT_SCHEMA",
    "LOOKUP_REQUESTS",
    "ROUTE_ITEMS",
    "read_flights",
    "read_flights_csv",
    "read_table",
    "table_path",
]
