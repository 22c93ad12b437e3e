"""Whole runs agree with the single-question jobs they are built from."""

from __future__ import annotations

import csv
import io
import zipfile

import pandas as pd
import pytest
from rowset import rows
from flightlens.plans import publish as pub
from flightlens.plans import questions as q
from flightlens.schema import  HEADER_FIELDS
from flightlens.sources import archives as ar
from flightlens.sources.tables import read_table
from flightlens.sources.text import read_ctrl_a


def assert_published(spark, summary, flights, tables_dir):
    """The serving tables hold the items of an earlier run with fresh ones put by key."""
    fresh = {pub.CARRIER_ITEMS: q.best_carriers_by_origin(flights), pub.DEST_ITEMS: q.best_destinations_by_origin(flights),
             pub.ROUTE_ITEMS: q.route_mean_arrival_delay(flights), pub.TRIP_ITEMS: q.best_two_leg_trips(flights)}
    for kind, answer in fresh.items():
        want = {r["col_id"]: r[kind.columns[-1]] for r in pub.keyed_items(answer, kind).collect()}
        if kind is not pub.TRIP_ITEMS:
            want = {r["col_id"]: r[kind.columns[-1]] for r in read_table(spark, tables_dir, kind.name).collect()} | want
        got = summary[f"flightlens_{kind.name}"]
        found = {r["col_id"]: r[kind.columns[-1]] for r in spark.read.parquet(got.path).collect()}
        assert got.rows == len(found) and set(found) == set(want)
        assert all(value == pytest.approx(want[key], abs=1e-4) for key, value in found.items())


def test_archive_rows_match_a_plain_reading(spark, sf001):
    archives = pd.read_parquet(f"{sf001}/archives.parquet")
    expected = []
    for path, content in zip(archives.path, archives.content):
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            assert zf.testzip() is None
        except Exception:
            continue
        for name in zf.namelist():
            if not name.lower().endswith(".csv"):
                continue
            recs = [r for r in csv.reader(io.StringIO(zf.read(name).decode("utf-8-sig"), newline="")) if r]
            idx = [recs[0].index(h) for h in HEADER_FIELDS]
            for r in recs[1:]:
                expected.append((path, name, *[(r[i] if i < len(r) else "") or None for i in idx]))
    got = ar.archive_rows(ar.parse_archives(read_table(spark, sf001, "archives")))
    assert rows(got) == sorted(expected, key=repr)


def test_archive_flights_are_typed_clean_records(spark, sf001):
    parsed = ar.parse_archives(read_table(spark, sf001, "archives"))
    typed = ar.archive_flights(parsed)
    assert typed.count() == ar.clean_rows(parsed).count()
    assert dict(typed.dtypes)["flight_date"] == "date" and dict(typed.dtypes)["arr_delay"] == "double"
    text = {(r.archive_path, r.flight_num, r.arr_delay) for r in ar.clean_rows(parsed).collect()}
    got = {(r.archive_path, r.flight_num, r.arr_delay) for r in typed.collect()}
    assert {(p, n, float(a)) for p, n, a in text} == got
