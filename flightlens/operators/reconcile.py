"""Differences between two results, as bags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_results(
    left: DataFrame, right: DataFrame, left_name: str = "left", right_name: str = "right"
) -> DataFrame:
    """Rows of one side not matched by an equal row of the other, tagged by side.

    Duplicates count (a row twice on the left and once on the right leaves one
    left row) and NULL equals NULL. Row order and partitioning do not matter.

    Both sides are tagged +1 and -1, unioned and counted per distinct row in a
    single aggregation (partial on the map side, one shuffle); a row whose
    count is not 0 is repeated |count| times on the side that holds more.

    Columns: side, then the columns of ``left``.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_n")).unionByName(
        right.select(*cols, F.lit(-1).alias("_n"))
    )
    counted = tagged.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    side = F.when(F.col("_n") > 0, F.lit(left_name)).otherwise(F.lit(right_name))
    return counted.select(
        F.explode(F.array_repeat(side, F.abs(F.col("_n")).cast("int"))).alias("side"), *cols
    )
