"""Run one flightlens job from the command line.

    spark-submit --py-files flightlens.zip flightlens/__main__.py JOB TABLES_DIR [--out PATH] [--show N] [--set NAME=VALUE ...]
    python -m flightlens JOB TABLES_DIR [--out PATH] [--show N] [--set NAME=VALUE ...]
    python -m flightlens follow --topic NAME=VALUE ... --out PATH [--report NAME ...] [--every INTERVAL]

JOB is a job name (``python -m flightlens --list`` prints them) and TABLES_DIR
the folder holding the stored Parquet tables, or the job's own files. --set
gives a job its further settings, such as ``--set reports_dir=/data/reports``.
The result is written as Parquet to --out, or its first --show rows are
printed. Work files go below the session's spark.checkpoint.dir.

``follow`` keeps the running reports current from the flight topic until it is
stopped, with snapshots and checkpoints below --out; started again with the
same --out it resumes. --topic gives the Kafka source its options, such as
``kafka.bootstrap.servers=host:9092`` and ``subscribe=flights``.
"""

from __future__ import annotations

import argparse
import inspect

from flightlens.jobs import answers, ingest, pipelines, questions, reports, serving, streams
from flightlens.streaming.reports import ALL_REPORTS
from flightlens.streaming.source import TopicSource

JOB_MODULES = [answers, questions, reports, serving, ingest, streams, pipelines]


def available_jobs() -> dict:
    """Public job functions of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    jobs[name] = fn
    return jobs


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def command_line() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here, or the snapshots of follow")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--set", type=_pair, action="append", default=[], metavar="NAME=VALUE", help="a further setting of the job")
    parser.add_argument("--topic", type=_pair, action="append", default=[], metavar="NAME=VALUE", help="an option of the Kafka source")
    parser.add_argument("--report", action="append", choices=[r.name for r in ALL_REPORTS], help="follow these reports only")
    parser.add_argument("--every", default="300 seconds", help="time between snapshots")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = command_line()
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return

    from flightlens.config import build_session

    if args.job == "follow":
        topic = dict(args.topic)
        if "kafka.bootstrap.servers" not in topic or not {"subscribe", "subscribePattern", "assign"} & set(topic) or not args.out:
            parser.error("follow needs --out and --topic options for kafka.bootstrap.servers and subscribe")
        streams.follow_topic(build_session("flightlens-follow"), TopicSource("kafka", options=topic), args.out, args.report, {"processingTime": args.every})
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR")
    settings = dict(args.set)
    if unknown := set(settings) - set(list(inspect.signature(jobs[args.job]).parameters)[2:]):
        parser.error(f"{args.job} has no setting {min(unknown)}")
    result = jobs[args.job](build_session(f"flightlens-{args.job}"), args.tables_dir, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
