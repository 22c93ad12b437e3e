"""Batch questions as jobs: each takes a session and the folder of stored
tables and returns the answer over ``flight_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.plans import questions as q
from flightlens.plans.zipf import airport_zipf_fit as _zipf
from flightlens.sources.tables import read_flights


def airport_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.airport_endpoints(read_flights(spark, tables_dir))


def delay_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.delay_observation_rows(read_flights(spark, tables_dir))


def trip_leg_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.trip_leg_candidates(read_flights(spark, tables_dir))


def best_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.best_trip_legs(read_flights(spark, tables_dir))


def airport_traffic_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.airport_traffic_ranks(read_flights(spark, tables_dir))


def carrier_departure_delays_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.carrier_departure_delays_by_origin(read_flights(spark, tables_dir))


def destination_departure_delays_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.destination_departure_delays_by_origin(read_flights(spark, tables_dir))


def busiest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.busiest_airports(read_flights(spark, tables_dir))


def airport_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.airport_flight_counts(read_flights(spark, tables_dir))


def best_carriers_by_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.best_carriers_by_arrival_delay(read_flights(spark, tables_dir))


def carrier_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.carrier_arrival_delays(read_flights(spark, tables_dir))


def weekday_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.weekday_arrival_delays(read_flights(spark, tables_dir))


def best_carriers_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.best_carriers_by_origin(read_flights(spark, tables_dir))


def best_destinations_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.best_destinations_by_origin(read_flights(spark, tables_dir))


def route_mean_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.route_mean_arrival_delay(read_flights(spark, tables_dir))


def airport_zipf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _zipf(read_flights(spark, tables_dir))


def best_two_leg_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.best_two_leg_trips(read_flights(spark, tables_dir))
