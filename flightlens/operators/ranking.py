"""Rankings: global top-N, per-group top-N, positions and frequency ranks.

Every ordering is total: ties on the ranked value are broken by the key
ascending (byte order), so results never depend on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n(df: DataFrame, order: Sequence[str | Column], n: int | None = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows, sorted, when ``n`` is None).

    Planned as TakeOrderedAndProject: each task keeps its own best ``n`` and
    only those meet in the final merge, so the cost does not grow with the
    number of groups.
    """
    ordered = df.orderBy(*_cols(order))
    return ordered if n is None else ordered.limit(n)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], n: int = 10
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``; ties never extend ``n``.

    ``row_number() <= n`` lets Spark insert a WindowGroupLimit below the
    shuffle, so every task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order``, as the first column.

    The numbering is global, so it runs in one task; use it on results with one
    row per carrier, weekday or airport (a bounded domain), not on flight rows.
    """
    w = Window.orderBy(*_cols(order))
    return df.select(F.row_number().over(w).alias(name), *df.columns)


def frequency_ranks(df: DataFrame, value: str, key: str) -> DataFrame:
    """Dense and ordinal ranks of ``value``, largest first.

    dense_rank is 1 plus the number of distinct larger values; ordinal_rank
    numbers rows 1..n with equal values ordered by ``key``. One row per key of
    a bounded domain (airports), ranked in one task.
    """
    w_value = Window.orderBy(F.desc(value))
    w_total = Window.orderBy(F.desc(value), F.asc(key))
    return df.select(
        *df.columns,
        F.dense_rank().over(w_value).alias("dense_rank"),
        F.row_number().over(w_total).alias("ordinal_rank"),
    )


def _stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once: a reliable checkpoint when the session has a
    checkpoint folder, else a persisted copy."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def running_total(df: DataFrame, order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over this row and every row before it in ``order``.

    The rows are range-sorted over all tasks and checkpointed, each partition
    sums its own rows, and a table with one offset per partition (its size
    bounded by the partition count) is broadcast to add the totals of the
    partitions before it.
    """
    # The checkpoint fixes which partition each row sorted into.
    ranged = _stage(df.orderBy(*_cols(order)).withColumn("_part", F.spark_partition_id()))
    upto = Window.partitionBy("_part").orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.sum(value).alias("_total"))
        .select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    )
    local = ranged.withColumn("_local", F.sum(value).over(upto))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_local") + F.col("_offset"))
        .drop("_part", "_local", "_offset")
    )
