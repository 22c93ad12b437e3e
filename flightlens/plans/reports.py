"""Ranked text reports and keyed text lines.

Reports carry a ``position`` (1 = best) next to each ``line``; numbers are
written as plain integers or with exactly six decimals, the exact binary value
rounded with ties to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import six_decimals
from flightlens.operators.ranking import with_position
from flightlens.plans import questions as q
from flightlens.sources.text import result_line


def busiest_airports_report(flights: DataFrame) -> DataFrame:
    """``airport<TAB>traffic`` lines, busiest first. Columns: position, line."""
    ranked = with_position(q.busiest_airports(flights), [F.desc("flights"), F.asc("airport")])
    return ranked.select("position", result_line(["airport"], F.col("flights").cast("string")).alias("line"))


def best_carriers_report(flights: DataFrame) -> DataFrame:
    """``carrier<TAB>delay`` lines for the ten best carriers, best first."""
    ranked = with_position(q.best_carriers_by_arrival_delay(flights), ["delay", "airline"])
    return ranked.select("position", result_line(["airline"], six_decimals("delay")).alias("line"))


def weekday_delays_report(flights: DataFrame) -> DataFrame:
    """``day<TAB>delay`` lines, ascending by delay then day."""
    ranked = with_position(q.weekday_arrival_delays(flights), ["delay", "day_of_week"])
    return ranked.select(
        "position",
        result_line([F.col("day_of_week").cast("string")], six_decimals("delay")).alias("line"),
    )


def route_delay_lines(flights: DataFrame) -> DataFrame:
    """``origin:dest<TAB>mean`` per route. Column: line."""
    return q.route_mean_arrival_delay(flights).select(
        result_line(["origin", "dest"], six_decimals("mean_delay")).alias("line")
    )
