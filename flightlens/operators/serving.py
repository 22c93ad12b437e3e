"""Keyed serving tables: versioned Parquet folders with put-by-key semantics.

A serving table holds one item per key (``col_id``). Publishing puts items:
an item replaces the stored item with the same key and every other stored
item stays as it was, so publishing the same items twice changes nothing.

Plain Parquet has no MERGE, and Spark refuses to overwrite a path it is
reading. Each publish therefore writes the merged table as a new version
folder ``<root>/v=<n>``; a version counts once its writer committed it
(Spark's ``_SUCCESS`` marker). Writing version ``n`` again (a retried stream
batch) rebuilds it from the newest version below ``n`` and overwrites it, so
retries are harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer options of tables of keyed items. Keys are unique and share long beginnings with their
# neighbours; the second version of Parquet's pages stores only how each differs from the one before.
ITEM_TABLE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def committed_subfolders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Names of the subfolders of ``root`` matching ``pattern`` that hold a
    committed Spark write (a ``_SUCCESS`` marker), listed on the driver
    through the Hadoop file system of the path, so any store Spark writes to
    works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{pattern}/_SUCCESS"))
    return sorted(status.getPath().getParent().getName() for status in (found or []))


def upsert(current: DataFrame, fresh: DataFrame, keys: Sequence[str] = ("col_id",)) -> DataFrame:
    """``current`` with every item of ``fresh`` put by key.

    A left-anti join drops the replaced items, then the fresh ones are added.
    Both sides shuffle on the key, or the fresh side is broadcast when
    adaptive execution measures it as small; no side is collected.
    """
    keys = list(keys)
    kept = current.join(fresh.select(*keys), keys, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


class VersionedTable:
    """A keyed table stored as committed version folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:09d}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        names = committed_subfolders(self.spark, self.root, "v=*")
        return sorted(int(name.split("=", 1)[1]) for name in names)

    def latest(self, below: int | None = None) -> int | None:
        """The newest committed version (below ``below`` when given)."""
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version below {self.root}")
        return self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing an uncommitted or retried
        attempt) and return the committed version as read back."""
        df.write.mode("overwrite").options(**ITEM_TABLE_OPTIONS).parquet(self.path(version))
        return self.spark.read.parquet(self.path(version))

    def put(self, fresh: DataFrame, version: int, keys: Sequence[str] = ("col_id",)) -> DataFrame:
        """Write ``version`` = newest version below it with ``fresh`` put by key."""
        base = self.latest(below=version)
        if base is None:
            merged = fresh
        else:
            merged = upsert(self.read(base), fresh, keys)
        return self.write(merged, version)


class DatedTable:
    """A keyed table whose changes lie in a folder for each month and version, by date: of each key the newest row counts.

    Readers of some dates list only the folders of their months, and the scan
    skips the pages of other dates. Writing a version again (a retried stream
    batch) replaces it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], date: str):
        self.spark, self.root, self.schema, self.keys, self.date = spark, root.rstrip("/"), schema, list(keys), date

    def put(self, rows: DataFrame, version: int) -> None:
        """Add ``rows`` as the changes of ``version``."""
        month = F.substring(F.col(self.date).cast("string"), 1, 7).alias("month")
        dated = rows.select(*self.schema.fieldNames(), month, F.lit(version).alias("v")).repartition("month").sortWithinPartitions("month", self.date)
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "v").parquet(self.root)

    def changes(self, dates: Sequence[object] | None = None) -> DataFrame:
        """Every row ever written, of all ``dates`` or those given, with its version v."""
        folders = [self.root] if dates is None else sorted({f"{self.root}/month={str(date)[:7]}" for date in dates})
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        store = folder(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [f for f in folders if store.exists(folder(f))]
        columns = T.StructType([*self.schema.fields, T.StructField("v", T.IntegerType())])
        if not found:
            return self.spark.createDataFrame([], columns)
        rows = self.spark.read.schema(columns).option("basePath", self.root).parquet(*found).select(columns.fieldNames())
        return rows if dates is None else rows.where(F.col(self.date).isin(list(dates)))

    def read(self, dates: Sequence[object] | None = None, below: int | None = None) -> DataFrame:
        """The table as it stands, or as it stood before the version ``below``."""
        rows = self.changes(dates)
        rows = rows if below is None else rows.where(F.col("v") < below)
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.fieldNames()), "v").alias("row"))
        return newest.select("row.*")


class ChangeLog:
    """Rows put into a keyed table, in one folder below ``root`` for each version.

    Rows are written by the tasks that made them, neither dealt out nor sorted,
    so a version may be many times larger than what it was made from. Writing a
    version again (a retried stream batch) replaces it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def put(self, rows: DataFrame, version: int) -> None:
        """Add ``rows`` as the changes of ``version``."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/v={version}", compression="zstd")

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        return sorted(int(name.split("=", 1)[1]) for name in committed_subfolders(self.spark, self.root, "v=*"))

    def changes(self) -> DataFrame:
        """Every row ever put, with its version v."""
        columns = T.StructType([*self.schema.fields, T.StructField("v", T.IntegerType())])
        folders = [f"{self.root}/v={version}" for version in self.versions()]
        if not folders:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).option("basePath", self.root).parquet(*folders)


def lookup_by_key(items: DataFrame, requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Items whose ``keys`` equal a request's, one row per (request, item).

    A plain equi-join: it shuffles both sides on the key, or broadcasts the
    side adaptive execution measures as small.
    """
    return requests.join(items, list(keys), "inner")


def lookup_by_range(
    items: DataFrame,
    requests: DataFrame,
    group: Sequence[str],
    value: str,
    lo: str,
    hi: str,
    order: Sequence[str],
    request_key: str = "request_id",
) -> DataFrame:
    """For each request, the items of its group whose ``value`` lies within
    [lo, hi], both inclusive, a NULL bound meaning unbounded, numbered
    1, 2, ... in ``order`` as ``position``.

    Items with a NULL value never match, and lo above hi matches nothing. The
    join is an equality on the group (for example the origin) with the range
    as a post-filter, so it never becomes a cross product; numbering is per
    request.
    """
    joined = requests.join(items, list(group), "inner").where(
        F.col(value).isNotNull()
        & (F.col(lo).isNull() | (F.col(value) >= F.col(lo)))
        & (F.col(hi).isNull() | (F.col(value) <= F.col(hi)))
    )
    w = Window.partitionBy(request_key).orderBy(*order)
    return joined.withColumn("position", F.row_number().over(w))
