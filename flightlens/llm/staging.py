"""Tables that a job writes to the shared folder to cut its lineage.

A staged table survives lost executors and is computed once however often it
is read. It stays in the shared folder after the job; clean that folder like
any other checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlens.config import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
