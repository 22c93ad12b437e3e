"""Publishing keyed results: items, Ctrl-A export, typed staging, put by key.

The load path of every keyed result is the same three steps:

1. export the fresh items as Ctrl-A separated text, ``col_id`` first;
2. load the export into a typed staging table (Parquet with a fixed schema;
   the per-origin carrier ranking stages its delay as a 32-bit float);
3. put the staged items into the serving table by ``col_id``, writing a new
   table version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions import key_id, shortest_decimal
from flightlens.operators.serving import ITEM_TABLE_OPTIONS, VersionedTable, upsert
from flightlens.schema import (
    CARRIER_ITEM_SCHEMA,
    DEST_ITEM_SCHEMA,
    ROUTE_ITEM_SCHEMA,
    TRIP_ITEM_SCHEMA,
)
from flightlens.sources.text import read_ctrl_a, write_ctrl_a


@dataclass(frozen=True)
class ItemKind:
    """How one result becomes serving items."""

    name: str
    key_columns: tuple[str, ...]
    value_column: str
    staging_schema: T.StructType
    serving_schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.serving_schema.fields]


CARRIER_ITEMS = ItemKind(
    "carrier_origin_items", ("origin", "airline"), "delay",
    T.StructType([*CARRIER_ITEM_SCHEMA.fields[:3], T.StructField("delay", T.FloatType())]),
    CARRIER_ITEM_SCHEMA,
)
DEST_ITEMS = ItemKind("dest_origin_items", ("origin", "dest"), "delay", DEST_ITEM_SCHEMA, DEST_ITEM_SCHEMA)
ROUTE_ITEMS = ItemKind("route_delay_items", ("origin", "dest"), "mean_delay", ROUTE_ITEM_SCHEMA, ROUTE_ITEM_SCHEMA)
TRIP_ITEMS = ItemKind(
    "two_leg_trip_items", ("flight_date", "x_airport", "y_airport", "z_airport"), "delay",
    TRIP_ITEM_SCHEMA, TRIP_ITEM_SCHEMA,
)


def keyed_items(result: DataFrame, kind: ItemKind) -> DataFrame:
    """Prefix a result with ``col_id``, its key columns joined by ':'.

    Dates become yyyy-mm-dd text first, so the key and the stored date agree.
    """
    cols = []
    for f in kind.serving_schema.fields[1:]:
        c = F.col(f.name)
        if f.name == "flight_date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.cast(f.dataType).alias(f.name))
    typed = result.select(*cols)
    return typed.select(key_id(*kind.key_columns).alias("col_id"), *typed.columns)


def export_fields(kind: ItemKind) -> list[Column]:
    """Text fields of an export line: col_id, keys and texts as they are, the
    value as the shortest decimal that reads back as the same double."""
    fields = []
    for f in kind.serving_schema.fields:
        c = F.col(f.name)
        fields.append(shortest_decimal(c) if isinstance(f.dataType, T.DoubleType) else c)
    return fields


def export_items(items: DataFrame, kind: ItemKind, path: str) -> None:
    """Write items as Ctrl-A separated text, col_id first."""
    write_ctrl_a(items, export_fields(kind), path)


def load_staging(spark: SparkSession, export_path: str, kind: ItemKind, staging_path: str) -> DataFrame:
    """Load a Ctrl-A export into its typed staging table and return the table."""
    rows = read_ctrl_a(spark, export_path, kind.staging_schema)
    rows.write.mode("errorifexists").options(**ITEM_TABLE_OPTIONS).parquet(staging_path)
    return spark.read.parquet(staging_path)


def staged_to_items(staged: DataFrame, kind: ItemKind) -> DataFrame:
    """Staged rows in the serving schema (a 32-bit delay widens to double)."""
    return staged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in kind.serving_schema.fields])


def publish_items(
    spark: SparkSession,
    items: DataFrame,
    kind: ItemKind,
    work: str,
    serving: VersionedTable,
    version: int,
    base: DataFrame | None = None,
) -> DataFrame:
    """Export, stage and put ``items`` into ``serving`` as ``version``.

    ``base`` is the table as it stands when the serving table has no version
    yet (the stored table of an earlier run); otherwise the newest version
    below ``version`` is the base. Returns the new version.
    """
    export_path = f"{work}/export/{kind.name}"
    staging_path = f"{work}/staging/{kind.name}"
    export_items(items, kind, export_path)
    staged = staged_to_items(load_staging(spark, export_path, kind, staging_path), kind)
    if base is not None and serving.latest(below=version) is None:
        return serving.write(upsert(base.select(*kind.columns), staged), version)
    return serving.put(staged, version)
