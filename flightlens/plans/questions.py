"""The questions, each written once over a flights DataFrame.

Every function takes a DataFrame with the flight columns (a Parquet scan, a
parsed CSV folder, parsed messages or a persisted shared scan) and returns a
DataFrame; nothing is collected. Next to each question is the same question in
plain SQL over a view named ``flight_records``, used to check the DataFrame
plan against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.delays import delay_observations, weighted_mean_delay
from flightlens.operators.ranking import frequency_ranks, top_n, top_n_per_group, with_position
from flightlens.operators.traffic import airport_endpoints, airport_traffic
from flightlens.operators.trips import best_legs, connect_legs, leg_candidates

TOP_N = 10

# Shared SQL fragments: rows that carry traffic, and late flights.
_WEIGHTED = "flights > 0 AND NOT isnan(flights)"
_LATE_ARR = f"{_WEIGHTED} AND arr_delay > 0 AND NOT isnan(arr_delay)"
_LATE_DEP = f"{_WEIGHTED} AND dep_delay > 0 AND NOT isnan(dep_delay)"
_WEIGHT = "CAST(trunc(flights) AS BIGINT)"
_ENDS = f"""ends AS (
  SELECT origin AS airport, flights FROM flight_records WHERE {_WEIGHTED}
  UNION ALL
  SELECT dest AS airport, flights FROM flight_records WHERE {_WEIGHTED})"""
_COUNTS = f"""counts AS (
  SELECT airport, CAST(sum(CAST(trunc(flights) AS BIGINT)) AS BIGINT) AS flights
  FROM ends GROUP BY airport)"""


def _mean_sql(keys: str, late: str, name: str = "delay", where: str = "") -> str:
    extra = f" AND {where}" if where else ""
    return (
        f"SELECT {keys}, sum({late[0]} * flights) / sum({_WEIGHT}) AS {name} "
        f"FROM flight_records WHERE {late[1]}{extra} GROUP BY ALL HAVING sum({_WEIGHT}) > 0"
    )


# ---------------------------------------------------------------- traffic ---

AIRPORT_ENDPOINTS_SQL = f"WITH {_ENDS} SELECT airport, flights FROM ends"


def busiest_airports(flights: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` airports with most weighted departures plus arrivals.

    Traffic sums the weights of flights with weight > 0 at both ends and is
    truncated toward zero after summing. Equal traffic goes by code ascending.

    Columns: airport, flights (long).
    """
    return top_n(airport_traffic(flights, "total"), [F.desc("flights"), F.asc("airport")], n)


BUSIEST_AIRPORTS_SQL = f"""WITH {_ENDS}
SELECT airport, CAST(trunc(sum(flights)) AS BIGINT) AS flights FROM ends
GROUP BY airport ORDER BY flights DESC, airport LIMIT {TOP_N}"""


def airport_flight_counts(flights: DataFrame) -> DataFrame:
    """Traffic of every airport with each weight truncated first; airports
    whose traffic is then 0 are kept. The count table behind the Zipf fit.

    Columns: airport, flights (long).
    """
    return airport_traffic(flights, "row")


AIRPORT_FLIGHT_COUNTS_SQL = f"WITH {_ENDS}, {_COUNTS} SELECT airport, flights FROM counts"


def airport_traffic_ranks(flights: DataFrame) -> DataFrame:
    """Each airport's truncated traffic with its dense and ordinal rank.

    Columns: airport, flights, dense_rank, ordinal_rank.
    """
    return frequency_ranks(airport_flight_counts(flights), "flights", "airport")


AIRPORT_TRAFFIC_RANKS_SQL = f"""WITH {_ENDS}, {_COUNTS}
SELECT airport, flights,
       CAST(dense_rank() OVER (ORDER BY flights DESC) AS INTEGER) AS dense_rank,
       CAST(row_number() OVER (ORDER BY flights DESC, airport) AS INTEGER) AS ordinal_rank
FROM counts"""


# ----------------------------------------------------------------- delays ---

DELAY_OBSERVATIONS_SQL = f"""
SELECT 'arr' AS kind, carrier, origin, dest, day_of_week, arr_delay * flights AS score, {_WEIGHT} AS weight
FROM flight_records WHERE {_LATE_ARR}
UNION ALL
SELECT 'dep' AS kind, carrier, origin, dest, day_of_week, dep_delay * flights AS score, {_WEIGHT} AS weight
FROM flight_records WHERE {_LATE_DEP}"""


def delay_observation_rows(flights: DataFrame) -> DataFrame:
    """The late-flight observations ('arr' and 'dep') behind every mean delay."""
    return delay_observations(flights)


def carrier_arrival_means(flights: DataFrame) -> DataFrame:
    """Mean arrival delay of late flights per carrier. Columns: airline, delay."""
    return weighted_mean_delay(flights, ["carrier"], "arr", rename={"carrier": "airline"})


def best_carriers_by_arrival_delay(flights: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` carriers with the lowest mean arrival delay of late flights;
    equal delays by carrier code. Columns: airline, delay."""
    return top_n(carrier_arrival_means(flights), ["delay", "airline"], n)


BEST_CARRIERS_BY_ARRIVAL_DELAY_SQL = (
    "SELECT * FROM (" + _mean_sql("carrier AS airline", ("arr_delay", _LATE_ARR)) + ") "
    f"ORDER BY delay, airline LIMIT {TOP_N}"
)


def carrier_arrival_delays(flights: DataFrame) -> DataFrame:
    """Every carrier by mean arrival delay of late flights, ascending, with
    its position (1 = smallest delay). Columns: position, airline, delay."""
    return with_position(carrier_arrival_means(flights), ["delay", "airline"])


CARRIER_ARRIVAL_DELAYS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY delay, airline) AS INTEGER) AS position, airline, delay FROM ("
    + _mean_sql("carrier AS airline", ("arr_delay", _LATE_ARR)) + ")"
)


def weekday_arrival_delays(flights: DataFrame) -> DataFrame:
    """Mean arrival delay of late flights per day_of_week as stored (never
    derived from the date), ascending by delay then day.
    Columns: day_of_week, delay."""
    means = weighted_mean_delay(flights.where(F.col("day_of_week").isNotNull()), ["day_of_week"], "arr")
    return means.orderBy("delay", "day_of_week")


WEEKDAY_ARRIVAL_DELAYS_SQL = (
    _mean_sql("day_of_week", ("arr_delay", _LATE_ARR), where="day_of_week IS NOT NULL")
    + " ORDER BY delay, day_of_week"
)


def carrier_departure_delays_by_origin(flights: DataFrame) -> DataFrame:
    """Mean departure delay of late flights per (origin, carrier), all pairs.
    Columns: origin, airline, delay."""
    return weighted_mean_delay(flights, ["origin", "carrier"], "dep", rename={"carrier": "airline"})


CARRIER_DEPARTURE_DELAYS_BY_ORIGIN_SQL = _mean_sql("origin, carrier AS airline", ("dep_delay", _LATE_DEP))


def best_carriers_by_origin(flights: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per origin, the ``n`` carriers with the lowest mean departure delay of
    late flights; equal delays by carrier code. Columns: origin, airline, delay."""
    return top_n_per_group(carrier_departure_delays_by_origin(flights), ["origin"], ["delay", "airline"], n)


BEST_CARRIERS_BY_ORIGIN_SQL = (
    "SELECT origin, airline, delay FROM (" + CARRIER_DEPARTURE_DELAYS_BY_ORIGIN_SQL + ") "
    f"QUALIFY row_number() OVER (PARTITION BY origin ORDER BY delay, airline) <= {TOP_N}"
)


def destination_departure_delays_by_origin(flights: DataFrame) -> DataFrame:
    """Mean departure delay of late flights per (origin, dest), all pairs.
    Columns: origin, dest, delay."""
    return weighted_mean_delay(flights, ["origin", "dest"], "dep")


DESTINATION_DEPARTURE_DELAYS_BY_ORIGIN_SQL = _mean_sql("origin, dest", ("dep_delay", _LATE_DEP))


def best_destinations_by_origin(flights: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per origin, the ``n`` destinations with the lowest mean departure delay
    of late flights; equal delays by dest code. Columns: origin, dest, delay."""
    return top_n_per_group(destination_departure_delays_by_origin(flights), ["origin"], ["delay", "dest"], n)


BEST_DESTINATIONS_BY_ORIGIN_SQL = (
    "SELECT origin, dest, delay FROM (" + DESTINATION_DEPARTURE_DELAYS_BY_ORIGIN_SQL + ") "
    f"QUALIFY row_number() OVER (PARTITION BY origin ORDER BY delay, dest) <= {TOP_N}"
)


def route_mean_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay of late flights on every directed route.
    Columns: origin, dest, mean_delay."""
    return weighted_mean_delay(flights, ["origin", "dest"], "arr", name="mean_delay")


ROUTE_MEAN_ARRIVAL_DELAY_SQL = _mean_sql("origin, dest", ("arr_delay", _LATE_ARR), name="mean_delay")


# ------------------------------------------------------------------ trips ---

def trip_leg_candidates(flights: DataFrame) -> DataFrame:
    """Every 2008 flight that can be a first or second trip leg."""
    return leg_candidates(flights)


def best_trip_legs(flights: DataFrame) -> DataFrame:
    """The best flight per leg kind, route and trip date."""
    return best_legs(leg_candidates(flights))


def best_two_leg_trips(flights: DataFrame, stage: bool = True) -> DataFrame:
    """Per 2008 trip date and airports X, Y, Z: the least-delayed morning
    X->Y flight and afternoon Y->Z flight two days later.

    Both join sides come from one best-leg table. Catalyst would push each
    side's leg test below the aggregation and scan the flights twice, so with
    ``stage`` the best legs (bounded by routes x trip dates) are checkpointed
    to the session's checkpoint folder first: one scan, one aggregation, and
    a lineage that a lost executor cannot send back to the flights.

    Columns: flight_date, x_airport, y_airport, z_airport, leg1_flight,
    leg1_time, leg2_flight, leg2_time, delay.
    """
    legs = best_legs(leg_candidates(flights))
    if stage and flights.sparkSession.sparkContext.getCheckpointDir():
        legs = legs.checkpoint(eager=True)
    return connect_legs(legs)


_HOUR_RE = r"^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$"

# Candidates, best legs and the join as separate CTEs: the flight label is
# computed once, before any window, so the join stays an equi-join.
TRIP_LEG_CANDIDATES_SQL = f"""WITH base AS (
  SELECT origin, dest, flight_date, carrier || '-' || flight_num AS flight, dep_time, arr_delay,
         CAST(regexp_extract(dep_time, '{_HOUR_RE}', 1) AS INTEGER) AS hour
  FROM flight_records
  WHERE flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
    AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
    AND regexp_matches(dep_time, '{_HOUR_RE}'))
SELECT 1 AS leg, origin AS from_airport, dest AS to_airport, flight_date AS trip_date, flight, dep_time, arr_delay
FROM base WHERE hour < 12 AND flight_date <= DATE '2008-12-29'
UNION ALL
SELECT 2 AS leg, origin AS from_airport, dest AS to_airport, CAST(flight_date - INTERVAL 2 DAY AS DATE) AS trip_date,
       flight, dep_time, arr_delay
FROM base WHERE hour > 12 AND flight_date >= DATE '2008-01-03'"""

BEST_LEGS_SQL = f"""WITH cand AS ({TRIP_LEG_CANDIDATES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY leg, from_airport, to_airport, trip_date
                               ORDER BY arr_delay, flight, dep_time) AS rn
  FROM cand)
SELECT leg, from_airport, to_airport, trip_date, flight, dep_time, arr_delay FROM ranked WHERE rn = 1"""

BEST_TWO_LEG_TRIPS_SQL = f"""WITH best AS ({BEST_LEGS_SQL}),
l1 AS (SELECT * FROM best WHERE leg = 1),
l2 AS (SELECT * FROM best WHERE leg = 2)
SELECT l1.trip_date AS flight_date, l1.from_airport AS x_airport, l1.to_airport AS y_airport,
       l2.to_airport AS z_airport, l1.flight AS leg1_flight, l1.dep_time AS leg1_time,
       l2.flight AS leg2_flight, l2.dep_time AS leg2_time, l1.arr_delay + l2.arr_delay AS delay
FROM l1 JOIN l2 ON l1.to_airport = l2.from_airport AND l1.trip_date = l2.trip_date"""


__all__ = [
    "airport_endpoints",
    "airport_flight_counts",
    "airport_traffic_ranks",
    "best_carriers_by_arrival_delay",
    "best_carriers_by_origin",
    "best_destinations_by_origin",
    "best_trip_legs",
    "best_two_leg_trips",
    "busiest_airports",
    "carrier_arrival_delays",
    "carrier_departure_delays_by_origin",
    "delay_observation_rows",
    "destination_departure_delays_by_origin",
    "route_mean_arrival_delay",
    "trip_leg_candidates",
    "weekday_arrival_delays",
]
