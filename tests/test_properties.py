"""Properties: answers equal a direct computation on small random inputs, and
do not depend on row order or partitioning; plans keep work in the JVM."""

from __future__ import annotations

import datetime as dt
import re

from rowset import rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlens.plans import questions as q
from flightlens.schema import FLIGHT_SCHEMA
from flightlens.sources.tables import read_flights

HOUR = re.compile(r"^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$")

airports = st.sampled_from(["AAA", "BBB", "CCC", "AAA "])
times = st.sampled_from(["0800", "930", "130", "1159", "1200", "1259", "1300", "2359", "2400", "7", "", "x1"])
dates = st.sampled_from([dt.date(2008, 1, 1), dt.date(2008, 1, 3), dt.date(2008, 12, 29),
                         dt.date(2008, 12, 31), dt.date(2007, 12, 30), dt.date(2009, 1, 2)])
delays = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 3.5, 12.0, 12.0, float("nan")]))
flight_rows = st.lists(
    st.tuples(st.sampled_from(["AA", "UA"]), st.sampled_from(["1", "2", "10"]), airports, airports,
              times, dates, delays, st.sampled_from([0.0, 0.5, 1.0, 2.0, None])),
    min_size=0, max_size=40,
)


def _frame(spark, data):
    full = [(1, d, c, n, o, de, t or None, 1.0, "1000", a, w) for c, n, o, de, t, d, a, w in data]
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


def _direct_trips(data):
    """Trips computed directly from the definition."""
    best = {}
    for c, n, o, de, t, d, a, _ in data:
        if a is None or a != a or not t or d.year != 2008:
            continue
        m = HOUR.match(t)
        if not m:
            continue
        hour = int(m.group(1))
        if hour < 12 and d <= dt.date(2008, 12, 29):
            key, trip = (1, o, de, d), d
        elif hour > 12 and d >= dt.date(2008, 1, 3):
            trip = d - dt.timedelta(days=2)
            key = (2, o, de, trip)
        else:
            continue
        cand = (a, f"{c}-{n}", t)
        if key not in best or cand < best[key]:
            best[key] = cand
    out = []
    for (leg, x, y, d), (a1, f1, t1) in best.items():
        if leg != 1:
            continue
        for (leg2, y2, z, d2), (a2, f2, t2) in best.items():
            if leg2 == 2 and y2 == y and d2 == d:
                out.append((d, x, y, z, f1, t1, f2, t2, a1 + a2))
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=flight_rows)
def test_trips_equal_direct_computation(spark, data):
    assert rows(q.best_two_leg_trips(_frame(spark, data), stage=False)) == _direct_trips(data)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=flight_rows)
def test_order_and_partitioning_change_nothing(spark, data):
    df = _frame(spark, data)
    shuffled = _frame(spark, list(reversed(data))).repartition(3)
    for question in (q.busiest_airports, q.carrier_arrival_delays, q.best_carriers_by_origin,
                     q.route_mean_arrival_delay, q.weekday_arrival_delays):
        assert rows(question(df)) == rows(question(shuffled))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf001):
    flights = read_flights(spark, sf001)
    for question in (q.busiest_airports, q.best_carriers_by_origin, q.route_mean_arrival_delay,
                     q.airport_traffic_ranks, q.delay_observation_rows):
        plan = _plan(question(flights))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trip_join_is_an_equi_join_with_pushed_filters(spark, sf001):
    flights = read_flights(spark, sf001)
    plan = _plan(q.best_two_leg_trips(flights, stage=False))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "GreaterThanOrEqual(flight_date,2008-01-01)" in plan
    scan = _plan(q.busiest_airports(flights))
    assert "GreaterThan(flights,0.0)" in scan
    assert "ReadSchema: struct<origin:string,dest:string,flights:double>" in scan


values = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from([1.0, 2.0, None])),
                  max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=values, right=values)
def test_diff_is_the_bag_difference(spark, left, right):
    from collections import Counter

    from flightlens.operators.reconcile import diff_results

    schema = "k string, v double"
    got = diff_results(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema))
    lc, rc = Counter(left), Counter(right)
    want = [("left", *r) for r in (lc - rc).elements()] + [("right", *r) for r in (rc - lc).elements()]
    assert rows(got) == sorted(want, key=repr)


keyed = st.dictionaries(st.sampled_from(["X:A", "X:B", "Y:A", "Z:Z"]), st.one_of(st.none(), st.floats(-5, 5)),
                        max_size=4)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=keyed, fresh=keyed)
def test_upsert_is_a_put_by_key(spark, stored, fresh):
    from flightlens.operators.serving import upsert

    schema = "col_id string, delay double"
    got = upsert(spark.createDataFrame(list(stored.items()), schema), spark.createDataFrame(list(fresh.items()), schema))
    assert rows(got) == rows(spark.createDataFrame(list({**stored, **fresh}.items()), schema))
