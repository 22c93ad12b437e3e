"""Running reports: several micro-batches, a restart, and equality with batch."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from rowset import rows
from pyspark.sql import functions as F
from flightlens.plans import questions as q
from flightlens.plans.publish import ROUTE_ITEMS, TRIP_ITEMS, keyed_items
from flightlens.schema import HEADER_LINE
from flightlens.sources.messages import flight_messages_to_rows
from flightlens.sources.tables import read_table
from flightlens.streaming import reports as rr
from flightlens.streaming.sinks import latest_snapshot, stream_snapshots
from flightlens.streaming.source import TopicSource, stream_flights

DRAIN = {"availableNow": True}


def _publish(spark, folder: str, lines: list[str], first_offset: int) -> None:
    rows_ = [(0, first_offset + i, None, line, dt.datetime(2009, 3, 1)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows_, "topic_partition int, msg_offset long, msg_key string, msg_value string, "
                                 "msg_time timestamp").coalesce(1).write.mode("append").parquet(folder)


def test_later_better_leg_revises_trip_across_restart(spark, scratch):
    topic = f"{scratch}/topic"
    _publish(spark, topic, [HEADER_LINE,
                            "2,2008-01-01,AA,10,AAA,BBB,0800,10.00,1000,20.00,1.00",
                            "4,2008-01-03,UA,50,BBB,CCC,1300,4.00,1500,8.00,1.00"], 0)
    source = TopicSource(path=topic, files_per_batch=1)
    out, ckpt = f"{scratch}/snapshots", f"{scratch}/checkpoint"
    stream_snapshots(stream_flights(spark, source), rr.BEST_TWO_LEG_TRIPS, out, ckpt, DRAIN).awaitTermination()
    first = latest_snapshot(spark, out).collect()
    assert [(r.leg1_flight, r.leg2_flight, r.delay) for r in first] == [("AA-10", "UA-50", 28.0)]

    # Restart on the same checkpoint with one more message file.
    _publish(spark, topic, ["2,2008-01-01,UA,20,AAA,BBB,1159,-3.00,1400,-5.00,1.00"], 3)
    stream_snapshots(stream_flights(spark, source), rr.BEST_TWO_LEG_TRIPS, out, ckpt, DRAIN).awaitTermination()
    second = latest_snapshot(spark, out).collect()
    assert [(r.leg1_flight, r.leg2_flight, r.delay) for r in second] == [("UA-20", "UA-50", 3.0)]
    assert len(list(Path(out).glob("batch_id=*"))) == 2


@pytest.fixture(scope="module")
def split_topic(spark, sf0001, tmp_path_factory):
    """The stored messages split by offset range into three files."""
    folder = str(tmp_path_factory.mktemp("topic") / "messages")
    msgs = read_table(spark, sf0001, "flight_messages")
    msgs.repartitionByRange(3, "topic_partition", "msg_offset").write.parquet(folder)
    return folder, flight_messages_to_rows(msgs).drop("topic_partition", "msg_offset")


@pytest.mark.parametrize("report", rr.ALL_REPORTS, ids=lambda r: r.name)
def test_stream_equals_batch(spark, split_topic, scratch, report):
    folder, parsed = split_topic
    source = TopicSource(path=folder, files_per_batch=1)
    out = f"{scratch}/snapshots"
    query = stream_snapshots(stream_flights(spark, source), report, out, f"{scratch}/ckpt", DRAIN)
    query.awaitTermination()
    assert len(list(Path(out).glob("batch_id=*"))) == 3
    assert rows(latest_snapshot(spark, out)) == rows(report.finish(report.state(parsed)))


def test_stream_batch_agree_on_questions(spark, split_topic):
    _, parsed = split_topic
    finish = rr.CARRIER_ARRIVAL_DELAYS.finish(rr.CARRIER_ARRIVAL_DELAYS.state(parsed))
    assert rows(finish) == rows(q.carrier_arrival_delays(parsed))
    trips = rr.BEST_TWO_LEG_TRIPS.finish(rr.BEST_TWO_LEG_TRIPS.state(parsed))
    assert rows(trips) == rows(q.best_two_leg_trips(parsed))


def test_replayed_lines_parse_back_to_the_stored_rows(spark, sf0001):
    from flightlens.schema import FLIGHT_COLUMNS
    from flightlens.sources.messages import parse_flight_lines
    from flightlens.streaming.source import flight_lines

    stored = read_table(spark, sf0001, "flight_records")
    parsed = parse_flight_lines(flight_lines(stored).withColumnRenamed("msg_value", "value"), "value")
    expected = stored.where(~F.col("carrier").eqNullSafe("UniqueCarrier")).select(*[
        F.when(~F.isnan(c), F.col(c)).alias(c) if c in ("dep_delay", "arr_delay", "flights") else F.col(c)
        for c in FLIGHT_COLUMNS
    ])
    assert rows(parsed) == rows(expected)


def test_preview_prints_the_leading_rows(spark, split_topic, scratch, capsys):
    from flightlens.streaming.sinks import stream_preview

    folder, _ = split_topic
    source = TopicSource(path=folder, files_per_batch=3)
    stream_preview(stream_flights(spark, source), rr.BUSIEST_AIRPORTS, f"{scratch}/ckpt", 5, DRAIN).awaitTermination()
    out = capsys.readouterr().out
    assert "busiest_airports, batch 0" in out and "|airport|" in out
