"""The flight topic as a stream, and publishing stored flights to it.

The topic is Kafka in production. Where no broker is reachable, a folder of
Parquet files with the message columns stands in for it: each new file is new
messages, and the file source's checkpointed log plays the role of committed
offsets. Both forms give the same columns, so every running report reads
either one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import two_decimals
from flightlens.schema import FLIGHT_COLUMNS, HEADER_LINE, MESSAGE_SCHEMA
from flightlens.sources.messages import flight_messages_to_rows


@dataclass(frozen=True)
class TopicSource:
    """Where the flight topic is read from.

    ``format="kafka"`` reads a Kafka topic from its earliest offsets with the
    given options (``kafka.bootstrap.servers``, ``subscribe``, ...).
    ``format="parquet"`` reads message files below ``path`` (optionally only
    names matching ``glob``), ``files_per_batch`` files per micro-batch.
    """

    format: str = "parquet"
    path: str | None = None
    glob: str | None = None
    files_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Messages as a streaming DataFrame from the earliest offset.

    Columns: topic_partition, msg_offset, msg_key, msg_value, msg_time.
    """
    if source.format == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**source.options)
            .load()
        )
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("msg_time"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**source.options)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(source.files_per_batch))
    return reader.format(source.format).load(source.path)


def stream_flights(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Typed flight rows of the topic, header lines dropped, keyed by
    (topic_partition, msg_offset)."""
    return flight_messages_to_rows(read_topic(spark, source))


def flight_lines(records: DataFrame) -> DataFrame:
    """Stored flight rows as the CSV lines they were read from.

    day_of_week as a plain integer, flight_date as yyyy-mm-dd, text as
    stored, numbers with exactly two decimals ('NaN' for NaN), NULL as an
    empty field; a header row (carrier 'UniqueCarrier') becomes the header
    line. Columns: source_file, msg_value.
    """
    fields = []
    for c in FLIGHT_COLUMNS:
        if c == "flight_date":
            value = F.date_format(c, "yyyy-MM-dd")
        elif c in ("dep_delay", "arr_delay", "flights"):
            value = two_decimals(c)
        else:
            value = F.col(c).cast("string")
        fields.append(F.coalesce(value, F.lit("")))
    line = F.when(F.col("carrier") == "UniqueCarrier", F.lit(HEADER_LINE)).otherwise(F.concat_ws(",", *fields))
    return records.select("source_file", line.alias("msg_value"))


def publish_lines(lines: DataFrame, target: TopicSource) -> None:
    """Publish each line as one message with a NULL key, file by file.

    Kafka gets one record per line. The folder stand-in gets the message
    columns plus source_file, with ascending offsets. Lines are sorted by
    file, header lines first and then in the order in which they are stored;
    the sort splits a large file over several tasks.
    """
    lines = lines.withColumn("_line", F.monotonically_increasing_id()).orderBy(
        "source_file", F.col("msg_value") != HEADER_LINE, "_line"
    )
    if target.format == "kafka":
        (
            lines.select(F.lit(None).cast("string").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .options(**target.options)
            .save()
        )
        return
    out = lines.select(
        "source_file",
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        "msg_value",
        F.current_timestamp().alias("msg_time"),
    )
    out.write.mode("append").format(target.format).save(target.path)
