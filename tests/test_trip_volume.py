"""There are far more trips than legs: they are exported compressed, and never shuffled or sorted."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rowset import rows

from flightlens.functions import shortest_decimal
from flightlens.operators.serving import VersionedTable
from flightlens.plans import publish as pub
from flightlens.plans import questions as q
from flightlens.schema import FLIGHT_SCHEMA
from flightlens.sources import text


@pytest.fixture()
def hub_flights(spark):
    """On 20 dates, 20 airports with a flight to one hub and 20 airports with a flight from it two days later."""
    def flight(day, num, origin, dest, time):
        return (1, dt.date(2008, 3, 1) + dt.timedelta(days=day), "AA", str(num), origin, dest, time, 1.0, "2000", float(num + day), 1.0)

    first = [flight(3 * d, k, f"A{k:02d}", "HUB", "0800") for d in range(20) for k in range(20)]
    second = [flight(3 * d + 2, k, "HUB", f"Z{k:02d}", "1500") for d in range(20) for k in range(20)]
    return spark.createDataFrame(first + second, FLIGHT_SCHEMA)


def test_exports_are_gzip_files_of_bounded_length(spark, hub_flights, scratch, monkeypatch):
    monkeypatch.setattr(text, "LINES_PER_FILE", 1000)
    items = pub.keyed_items(q.best_two_leg_trips(hub_flights), pub.TRIP_ITEMS)
    pub.export_items(items, pub.TRIP_ITEMS, f"{scratch}/trips")
    files = list(Path(f"{scratch}/trips").glob("part-*"))
    assert len(files) >= 8 and all(f.name.endswith(".txt.gz") for f in files)
    assert rows(text.read_ctrl_a(spark, f"{scratch}/trips", pub.TRIP_ITEMS.staging_schema)) == rows(items)


def test_item_tables_store_keys_as_differences(spark, hub_flights, scratch):
    items = pub.keyed_items(q.best_two_leg_trips(hub_flights), pub.TRIP_ITEMS).coalesce(1)
    table = pub.publish_items(spark, items, pub.TRIP_ITEMS, scratch, VersionedTable(spark, f"{scratch}/serving"), 1)
    assert rows(table) == rows(items)
    for folder in ("staging", "serving"):
        (file,) = Path(f"{scratch}/{folder}").rglob("part-*.parquet")
        assert "DELTA_BYTE_ARRAY" in pq.ParquetFile(file).metadata.row_group(0).column(0).encodings


def test_shortest_decimal_of_whole_and_other_numbers(spark):
    found = spark.createDataFrame([(45.0,), (-3.5,), (0.0,), (-0.0,), (0.125,), (1e16,), (float("nan"),), (None,)], "c double")
    assert [r[0] for r in found.select(shortest_decimal("c")).collect()] == ["45.0", "-3.5", "0.0", "-0.0", "0.125", "10000000000000000.0", None, None]


def sorted_rows(node) -> list[int]:
    """How many rows each sort of an executed plan got, by the nearest count below it."""
    name = node.getClass().getSimpleName()
    if name.startswith("AdaptiveSparkPlan"):
        return sorted_rows(node.executedPlan())
    if name.endswith("QueryStageExec"):
        return sorted_rows(node.plan())
    children = [node.children().apply(i) for i in range(node.children().size())]
    found = [n for child in children for n in sorted_rows(child)]
    if name == "SortExec":
        below = children[0]
        while not below.metrics().contains("numOutputRows") and below.children().size():
            below = below.children().apply(0)
        if below.metrics().contains("numOutputRows"):
            found.append(below.metrics().apply("numOutputRows").value())
    return found
