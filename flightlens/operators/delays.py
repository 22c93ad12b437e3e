"""Weighted mean delays over late flights.

A flight counts toward a mean delay only when its weight and its delay are
both above zero: on-time and early flights leave both the numerator and the
denominator, so a group with no late flight is absent rather than ranked
first. A counted flight adds ``delay * flights`` to the score and its weight,
truncated toward zero, to the denominator; a group whose weight total is 0 is
dropped, since a NULL mean would sort first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import positive, truncated_weight

DELAY_COLUMNS = {"arr": "arr_delay", "dep": "dep_delay"}


def _delay_column(kind: str) -> str:
    try:
        return DELAY_COLUMNS[kind]
    except KeyError:
        raise ValueError(f"delay kind must be 'arr' or 'dep', not {kind!r}") from None


def late(kind: str) -> Column:
    """The condition under which a flight counts toward a ``kind`` mean delay."""
    return positive("flights") & positive(_delay_column(kind))


def delay_observations(flights: DataFrame) -> DataFrame:
    """The late-flight observations behind every mean delay.

    A flight gives an 'arr' observation when it arrived late and a 'dep'
    observation when it left late (possibly both), each with its carrier,
    origin, dest and day_of_week, score = delay * flights and weight =
    truncated flights. One scan feeds both kinds.

    Columns: kind, carrier, origin, dest, day_of_week, score, weight.
    """
    weight = truncated_weight("flights")
    obs = F.array(*[
        F.when(
            positive(column),
            F.struct(F.lit(kind).alias("kind"), (F.col(column) * F.col("flights")).alias("score")),
        )
        for kind, column in DELAY_COLUMNS.items()
    ])
    return (
        flights.where(positive("flights") & (positive("arr_delay") | positive("dep_delay")))
        .select("carrier", "origin", "dest", "day_of_week", weight.alias("weight"),
                F.explode(F.filter(obs, lambda o: o.isNotNull())).alias("o"))
        .select("o.kind", "carrier", "origin", "dest", "day_of_week", "o.score", "weight")
    )


def delay_sums(flights: DataFrame, keys: Sequence[str | Column], kind: str = "arr") -> DataFrame:
    """Score and weight totals of late flights per group: the additive state
    of a mean delay, safe to merge across partitions, files or micro-batches.

    Columns: keys..., score, weight.
    """
    column = _delay_column(kind)
    return (
        flights.where(late(kind))
        .groupBy(*keys)
        .agg(
            F.sum(F.col(column) * F.col("flights")).alias("score"),
            F.sum(truncated_weight("flights")).alias("weight"),
        )
    )


def mean_from_sums(sums: DataFrame, keys: Sequence[str], name: str = "delay") -> DataFrame:
    """score / weight per group, dropping groups whose weight is 0."""
    return sums.where(F.col("weight") > 0).select(
        *keys, (F.col("score") / F.col("weight")).alias(name)
    )


def weighted_mean_delay(
    flights: DataFrame,
    keys: Sequence[str],
    kind: str = "arr",
    name: str = "delay",
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Mean delay of late flights per group of ``keys``.

    ``kind`` is 'arr' (arrival) or 'dep' (departure); ``rename`` maps input
    key columns to output names (carrier -> airline).

    Columns: keys (renamed)..., name.
    """
    rename = rename or {}
    key_cols = [F.col(k).alias(rename.get(k, k)) for k in keys]
    out_keys = [rename.get(k, k) for k in keys]
    return mean_from_sums(delay_sums(flights, key_cols, kind), out_keys, name)
