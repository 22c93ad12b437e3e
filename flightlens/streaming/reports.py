"""The running reports: one state step and one finish step per question.

Every result is cumulative from the start of the topic. The state step is a
streaming aggregation (legal on a stream, kept in the checkpointed state
store, merged partially on the map side); the finish step ranks, cuts or joins
the full state and runs on each micro-batch's state in ``foreachBatch``, since
Spark refuses row_number and aggregate-aggregate joins on a stream. The batch
questions use the same operators, so stream and batch agree by construction.

No watermark is set: late rows always count and replayed lines count each
time, so state is bounded by the number of keys (airports, carriers, days,
routes, and routes x trip dates for legs), never by the number of messages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.delays import delay_sums, mean_from_sums
from flightlens.operators.ranking import top_n, top_n_per_group, with_position
from flightlens.operators.traffic import running_airport_traffic
from flightlens.operators.trips import best_legs, connect_legs, leg_candidates

TOP_N = 10


@dataclass(frozen=True)
class RunningReport:
    """A question kept current over the topic."""

    name: str
    state: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    # The finish step reads the state twice (a self-join), so the batch is
    # persisted while it runs.
    reuses_state: bool = False


BUSIEST_AIRPORTS = RunningReport(
    "busiest_airports",
    state=running_airport_traffic,
    finish=lambda s: top_n(s, [F.desc("flights"), F.asc("airport")], TOP_N),
)

AIRPORT_TRAFFIC = RunningReport(
    "airport_traffic",
    state=running_airport_traffic,
    finish=lambda s: with_position(s, [F.desc("flights"), F.asc_nulls_first("airport")]),
)

CARRIER_ARRIVAL_DELAYS = RunningReport(
    "carrier_arrival_delays",
    state=lambda f: delay_sums(f, [F.col("carrier").alias("airline")], "arr"),
    finish=lambda s: with_position(mean_from_sums(s, ["airline"]), ["delay", "airline"]),
)

WEEKDAY_ARRIVAL_DELAYS = RunningReport(
    "weekday_arrival_delays",
    state=lambda f: delay_sums(f.where(F.col("day_of_week").isNotNull()), ["day_of_week"], "arr"),
    finish=lambda s: mean_from_sums(s, ["day_of_week"]).orderBy("delay", "day_of_week"),
)

BEST_CARRIERS_BY_ORIGIN = RunningReport(
    "best_carriers_by_origin",
    state=lambda f: delay_sums(f, ["origin", F.col("carrier").alias("airline")], "dep"),
    finish=lambda s: top_n_per_group(
        mean_from_sums(s, ["origin", "airline"]), ["origin"], ["delay", "airline"], TOP_N
    ),
)

BEST_DESTINATIONS_BY_ORIGIN = RunningReport(
    "best_destinations_by_origin",
    state=lambda f: delay_sums(f, ["origin", "dest"], "dep"),
    finish=lambda s: top_n_per_group(mean_from_sums(s, ["origin", "dest"]), ["origin"], ["delay", "dest"], TOP_N),
)

ROUTE_MEAN_DELAY = RunningReport(
    "route_mean_delay",
    state=lambda f: delay_sums(f, ["origin", "dest"], "arr"),
    finish=lambda s: mean_from_sums(s, ["origin", "dest"], "mean_delay"),
)

BEST_TWO_LEG_TRIPS = RunningReport(
    "best_two_leg_trips",
    state=lambda f: best_legs(leg_candidates(f)),
    finish=connect_legs,
    reuses_state=True,
)

ALL_REPORTS = [
    BUSIEST_AIRPORTS,
    CARRIER_ARRIVAL_DELAYS,
    WEEKDAY_ARRIVAL_DELAYS,
    BEST_CARRIERS_BY_ORIGIN,
    BEST_DESTINATIONS_BY_ORIGIN,
    ROUTE_MEAN_DELAY,
    BEST_TWO_LEG_TRIPS,
]
