"""Rules of the questions on rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from rowset import rows
from pyspark.sql import functions as F

from flightlens.operators.reconcile import diff_results
from flightlens.operators.serving import VersionedTable, upsert
from flightlens.plans import questions as q
from flightlens.schema import FLIGHT_SCHEMA
from flightlens.sources.messages import parse_flight_lines


def flights(spark, data):
    """Flight rows from tuples of (carrier, origin, dest, arr_delay, flights,
    dep_delay=None, day_of_week=1, flight_date=2008-06-01, dep_time='0800',
    flight_num='1')."""
    full = []
    for i, t in enumerate(data):
        carrier, origin, dest, arr, w, *rest = t
        dep = rest[0] if len(rest) > 0 else None
        dow = rest[1] if len(rest) > 1 else 1
        date = rest[2] if len(rest) > 2 else dt.date(2008, 6, 1)
        dep_time = rest[3] if len(rest) > 3 else "0800"
        num = rest[4] if len(rest) > 4 else str(i)
        full.append((dow, date, carrier, num, origin, dest, dep_time, dep, "1000", arr, w))
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


def test_tie_at_tenth_place_keeps_lower_code(spark):
    # Twelve carriers at one origin; C09, C10 and C11 tie for the tenth place.
    data = [(f"C{i:02d}", "HUB", "X", 1.0, 1.0, float(min(i, 9) + 1)) for i in range(12)]
    top = q.best_carriers_by_origin(flights(spark, data)).collect()
    assert len(top) == 10
    assert sorted(r.airline for r in top)[-1] == "C09"


def test_fractional_weights(spark):
    df = flights(spark, [("AA", "X", "Y", 10.0, 1.5), ("BB", "X", "Y", 10.0, 0.5)])
    assert rows(q.carrier_arrival_delays(df)) == [(1, "AA", 15.0)]
    counts = dict((r.airport, r.flights) for r in q.airport_flight_counts(df).collect())
    assert counts == {"X": 1, "Y": 1}
    busiest = dict((r.airport, r.flights) for r in q.busiest_airports(df).collect())
    assert busiest == {"X": 2, "Y": 2}


def test_nan_and_text_delays(spark):
    # Made-up topic lines with a non-numeric and a NaN arrival delay.
    lines = spark.createDataFrame(
        [("2,2008-03-04,AA,1,AAA,BBB,0800,5.00,1000,abc,1.00",),
         ("2,2008-03-04,AA,2,AAA,BBB,0800,5.00,1000,NaN,1.00",),
         ("DayOfWeek,FlightDate,UniqueCarrier,FlightNum,Origin,Dest,DepTime,DepDelay,ArrTime,ArrDelay,Flights",),
         ('3,2008-03-06,"BB",3, BBB,CCC,1400,,1600,7.00,1.00',),
         ("4,2008-03-07,CC",)],
        "msg_value string",
    )
    parsed = parse_flight_lines(lines)
    assert parsed.count() == 4
    assert parsed.where(F.col("arr_delay").isNull()).count() == 3
    assert {r.carrier for r in parsed.collect()} == {"AA", "BB", "CC"}
    assert " BBB" in {r.origin for r in parsed.collect()}
    assert dict((r.airport, r.flights) for r in q.busiest_airports(parsed).collect())["AAA"] == 2
    assert rows(q.best_carriers_by_arrival_delay(parsed)) == [("BB", 7.0)]
    assert q.trip_leg_candidates(parsed).where(F.col("flight").startswith("AA")).count() == 0


def test_codes_compared_exactly(spark):
    df = flights(spark, [("AA", "ABC", "X", 5.0, 1.0), ("AA", "ABC ", "X", 7.0, 1.0), ("AA", "abc", "X", 9.0, 1.0)])
    assert len(q.route_mean_arrival_delay(df).collect()) == 3


def test_diff_results_is_a_bag_difference(spark):
    left = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None)], "k string, v double")
    right = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 2.0)], "k string, v double")
    assert rows(diff_results(left, right)) == [("left", "a", 1.0), ("right", "c", 2.0)]


def test_upsert_twice_changes_nothing(spark, scratch):
    stored = spark.createDataFrame([("X:A", 1.0), ("X:B", 2.0), ("Y:A", None)], "col_id string, delay double")
    fresh = spark.createDataFrame([("X:A", 5.0), ("Z:Z", 3.0)], "col_id string, delay double")
    table = VersionedTable(spark, f"{scratch}/serving")
    table.write(stored, 0)
    once = table.put(fresh, 1)
    twice = table.put(fresh, 2)
    assert rows(once) == rows(twice) == sorted(
        [("X:A", 5.0), ("X:B", 2.0), ("Y:A", None), ("Z:Z", 3.0)], key=repr
    )
    changed = spark.createDataFrame([("X:B", 9.0)], "col_id string, delay double")
    third = table.put(changed, 3)
    assert dict(rows(third))["X:B"] == 9.0 and dict(rows(third))["X:A"] == 5.0
    # A retried version is rebuilt from the version below it.
    assert rows(table.put(fresh, 2)) == rows(once)
    assert rows(upsert(stored, fresh)) == rows(once)


def test_running_total(spark):
    from flightlens.operators.ranking import running_total

    df = spark.range(0, 2000).select(
        F.format_string("f%05d", (F.col("id") * 7919) % 2000).alias("path"), (F.col("id") % 13).alias("bytes")
    ).repartition(5)
    total, want = 0, []
    for path, size in sorted(rows(df)):
        total += size
        want.append((path, size, total))
    assert sorted(rows(running_total(df, ["path"], "bytes", "running"))) == want
