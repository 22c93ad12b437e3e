"""Ingest jobs over the raw ZIP archives."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.config import work_dir
from flightlens.schema import FLIGHT_COLUMNS
from flightlens.sources import archives as ar
from flightlens.sources.files import list_folder
from flightlens.sources.tables import ARCHIVES, read_table


@dataclass
class CleaningRun:
    """Where one cleaning run left its outputs."""

    parsed: str
    clean_csv: str
    unreadable: str
    sizes: str
    inventory: str


def run_cleaning(spark: SparkSession, archives: DataFrame, out_dir: str, parse: Callable[[DataFrame], DataFrame] = ar.parse_archives) -> CleaningRun:
    """The cleaning job: ``parse`` every archive (or CSV file) once, then write the clean CSV
    files and the reports of unreadable archives, member counts and clean
    file sizes.

    The parsed rows are written once as Parquet below ``out_dir`` and every
    output reads that table, so no archive is decompressed twice and a lost
    executor never forces a re-read of the archives for a later step.
    """
    run = CleaningRun(
        parsed=f"{out_dir}/parsed",
        clean_csv=f"{out_dir}/clean",
        unreadable=f"{out_dir}/unreadable",
        sizes=f"{out_dir}/clean_sizes",
        inventory=f"{out_dir}/inventory",
    )
    parse(archives).write.mode("errorifexists").parquet(run.parsed)
    parsed = spark.read.parquet(run.parsed)
    ar.write_clean_csv(parsed, run.clean_csv)
    ar.unreadable_archives(parsed).write.mode("errorifexists").parquet(run.unreadable)
    ar.clean_file_sizes(parsed).write.mode("errorifexists").parquet(run.sizes)
    ar.member_inventory(parsed).write.mode("errorifexists").parquet(run.inventory)
    return run


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ar.parse_archives(read_table(spark, tables_dir, ARCHIVES))


def clean_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job over the archive listing and return the kept
    records: archive path, member and the eleven values as text."""
    run = run_cleaning(spark, read_table(spark, tables_dir, ARCHIVES), work_dir(spark, "clean-archives"))
    return ar.clean_rows(spark.read.parquet(run.parsed))


def archive_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight rows of the clean archive records, ready for the questions."""
    return ar.archive_flights(_parsed(spark, tables_dir))


def read_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV record of every readable archive, unvalidated."""
    return ar.archive_rows(_parsed(spark, tables_dir))


def unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the cleaning job skips: path and length."""
    return ar.unreadable_archives(_parsed(spark, tables_dir))


def csv_member_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and kept records per CSV member."""
    return ar.member_inventory(_parsed(spark, tables_dir))


def clean_file_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per clean CSV file with a running total."""
    return ar.clean_file_sizes(_parsed(spark, tables_dir))


def clean_archive_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the ZIP archives in a folder and account for each.

    ``tables_dir`` is that folder; archives may lie in folders below it.
    Clean files and reports go below ``out_dir``, or a fresh work folder.
    Paths in the result start at the folder.
    """
    archives = ar.list_archives(spark, tables_dir)
    run = run_cleaning(spark, archives, out_dir or work_dir(spark, "clean-folder"))
    return ar.archive_accounts(archives, spark.read.parquet(run.parsed))


def clean_unpacked_csvs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the on-time CSV files in a folder, each bound by its own header.

    ``tables_dir`` is that folder; files may lie in folders below it. Returns
    the kept records with csv_file, the file's path from the folder on.
    """
    run = run_cleaning(spark, list_folder(spark, tables_dir, ".csv"), out_dir or work_dir(spark, "clean-csvs"), ar.parse_csv_files)
    return ar.clean_rows(spark.read.parquet(run.parsed)).select(F.concat_ws("/", F.nullif("archive_path", F.lit("")), "member").alias("csv_file"), *FLIGHT_COLUMNS)
