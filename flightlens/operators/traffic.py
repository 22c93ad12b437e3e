"""Airport traffic: every weighted flight counts once at each end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import positive, truncated_weight


def airport_endpoints(flights: DataFrame) -> DataFrame:
    """One (airport, flights) row for the origin and one for the destination of
    every flight with a positive weight; a flight from an airport to itself
    gives two rows for that airport. Codes are kept exactly as stored.

    Columns: airport, flights.
    """
    return flights.where(positive("flights")).select(
        F.explode(F.array("origin", "dest")).alias("airport"), "flights"
    )


def airport_traffic(flights: DataFrame, truncate: str = "total") -> DataFrame:
    """Weighted departures plus arrivals per airport, as a long.

    ``truncate="total"`` sums the weights and truncates the sum toward zero;
    ``truncate="row"`` truncates each weight first (0.5 adds nothing), which
    keeps airports whose traffic is then 0. The aggregation is partial on the
    map side, so a hub airport costs one row per task before the shuffle.

    Columns: airport, flights.
    """
    ends = airport_endpoints(flights)
    if truncate == "total":
        value = F.sum("flights").try_cast("long")
    elif truncate == "row":
        value = F.sum(truncated_weight("flights"))
    else:
        raise ValueError(f"truncate must be 'total' or 'row', not {truncate!r}")
    return ends.groupBy("airport").agg(value.alias("flights"))


def running_airport_traffic(flights: DataFrame) -> DataFrame:
    """Untruncated weighted traffic per airport (the running stream form).

    Columns: airport, flights (double).
    """
    return airport_endpoints(flights).groupBy("airport").agg(F.sum("flights").alias("flights"))
