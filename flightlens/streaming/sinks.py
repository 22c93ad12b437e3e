"""Sinks of the running reports: full snapshots per micro-batch, previews.

A snapshot is the finished report over the whole state after a micro-batch,
written to ``<out>/batch_id=<n>``. The query owns these folders: a retried
batch overwrites its own folder and nothing else,
and the checkpoint holds offsets and state, so a restarted query resumes
where it stopped without counting a message twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.serving import committed_subfolders
from flightlens.streaming.reports import ALL_REPORTS, RunningReport

DEFAULT_TRIGGER = {"processingTime": "300 seconds"}


def snapshot_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id:09d}"


def snapshot_writer(
    finish: Callable[[DataFrame], DataFrame], out_dir: str, persist: bool = False
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``finish(state)`` as the batch's
    snapshot folder."""

    def write(state: DataFrame, batch_id: int) -> None:
        if persist:
            state = state.persist()
        try:
            finish(state).write.mode("overwrite").parquet(snapshot_path(out_dir, batch_id))
        finally:
            if persist:
                state.unpersist()

    return write


def start_query(
    state: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "complete",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``state`` with a ``foreachBatch`` sink and a checkpoint."""
    writer = (
        state.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def land_rows(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of rows to a Parquet table. The file sink records each
    committed micro-batch in its own log under ``out_dir``, so with the
    checkpoint every offset lands exactly once, across restarts too."""
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start(out_dir)
    )


def stream_snapshots(
    flights: DataFrame,
    report: RunningReport,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``report`` current over a stream of flight rows, writing one full
    snapshot folder per micro-batch. State is re-emitted whole each batch
    (complete mode), so every snapshot is the answer so far."""
    writer = snapshot_writer(report.finish, out_dir, persist=report.reuses_state)
    return start_query(report.state(flights), writer, checkpoint, trigger, "complete", report.name)


def start_all_reports(
    flights: DataFrame, out_dir: str, trigger: dict | None = None, reports: list[RunningReport] | None = None
) -> dict[str, StreamingQuery]:
    """Start every running report over one stream of flight rows, each with
    its own snapshot folder ``<out>/<name>/snapshots`` and checkpoint
    ``<out>/<name>/checkpoint``. Returns the queries by report name."""
    out = out_dir.rstrip("/")
    return {
        r.name: stream_snapshots(flights, r, f"{out}/{r.name}/snapshots", f"{out}/{r.name}/checkpoint", trigger)
        for r in (reports or ALL_REPORTS)
    }


def stream_preview(flights: DataFrame, report: RunningReport, checkpoint: str, n: int = 10,
                   trigger: dict | None = None, snapshots: str | None = None) -> StreamingQuery:
    """Print the leading ``n`` rows of the report after every micro-batch; with
    a ``snapshots`` folder the whole report is kept there too."""
    keep = snapshot_writer(report.finish, snapshots, persist=report.reuses_state) if snapshots else None

    def show(state: DataFrame, batch_id: int) -> None:
        print(f"-- {report.name}, batch {batch_id}")
        report.finish(state).show(n, truncate=False)
        if keep:
            keep(state, batch_id)

    return start_query(report.state(flights), show, checkpoint, trigger, "complete", f"{report.name}_preview")


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed snapshot below ``out_dir``."""
    names = committed_subfolders(spark, out_dir, "batch_id=*")
    if not names:
        raise FileNotFoundError(f"no snapshot below {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{names[-1]}")
