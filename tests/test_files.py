"""Files read by tasks themselves: CSV files in many splits, and archives and files of any name."""

from __future__ import annotations

import csv
import gzip
import io
import random
import zipfile

import pytest

from flightlens.jobs.ingest import clean_archive_folder, clean_unpacked_csvs
from flightlens.schema import HEADER_FIELDS
from flightlens.sources.tables import read_flights_csv

RECORD = "1,2008-01-01,AA,7,AAA,BBB,0900,5.00,1000,6.00,1.00"


def made_up_csv(rng: random.Random, records: int) -> bytes:
    """Invented records: fields with line breaks, quotes and commas, quotes in odd places, blank lines, mixed line ends."""
    words = ["a", "é", "1.5", "", '""', '"x\ny"', '"\n"', '"p,""q""\r\n\n,z"', 'in"side', '"half"open', '"""', '" "', "\r", '""""""', '"a,""\n"" b"']
    words.remove('"""')
    lines = [",".join(rng.choice(words) for _ in range(rng.randint(1, 5))) for _ in range(records)]
    return "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines).encode()


def plain_records(data: bytes) -> list[tuple]:
    """Python's CSV reader over the whole text, a lone CR kept as it is."""
    text = data.decode().replace("\r\n", "\x00").replace("\r", "\x01").replace("\x00", "\r\n")
    rows = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)
    return [tuple(((r + [None] * 3)[k] or "").replace("\x01", "\r") if (r + [None] * 3)[k] is not None else None for k in range(3)) for r in rows if r]


def test_flights_are_read_from_plain_and_gzip_files(spark, tmp_path):
    text = f"{','.join(HEADER_FIELDS)}\n{RECORD}\n"
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode() * 2))
    assert read_flights_csv(spark, str(tmp_path)).count() == 3


def test_files_and_archives_are_found_whatever_their_names(spark, tmp_path):
    text = f"{','.join(HEADER_FIELDS)}\n{RECORD}\n"
    names = ["a.zip", ".x.ZIP", "_new/b c%20+é.zip", "_new/.d/c.zip"]
    for name in names:
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("_one.csv", text)
            z.writestr("__MACOSX/._two.csv", text * 2)
    # Made up: an archive with one damaged member among sound ones, and a file that is no archive.
    sound = io.BytesIO()
    with zipfile.ZipFile(sound, "w") as z:
        z.writestr("good.csv", text)
        z.writestr("bad.txt", "q" * 100)
    (tmp_path / "landing" / "damaged.zip").write_bytes(sound.getvalue().replace(b"qqqq", b"qqqr", 1))
    (tmp_path / "landing" / "_not.zip").write_bytes(b"text")
    got = {r["path"]: tuple(r)[1:5] for r in clean_archive_folder(spark, str(tmp_path / "landing")).collect()}
    # The header line in the middle of the doubled text is a record like any other.
    assert got == {name: (True, 2, 4, 0) for name in names} | {"damaged.zip": (False, 0, 0, 0), "_not.zip": (False, 0, 0, 0)}

    for name in names:
        path = tmp_path / "unpacked" / name / "._x.csv"
        path.parent.mkdir(parents=True)
        path.write_text(text)
    assert sorted(r["csv_file"] for r in clean_unpacked_csvs(spark, str(tmp_path / "unpacked")).collect()) == sorted(f"{name}/._x.csv" for name in names)
    assert read_flights_csv(spark, str(tmp_path / "unpacked")).count() == 4


def test_folders_without_files(spark, tmp_path):
    assert clean_archive_folder(spark, str(tmp_path)).count() == clean_unpacked_csvs(spark, str(tmp_path)).count() == 0
    assert read_flights_csv(spark, str(tmp_path)).count() == 0
