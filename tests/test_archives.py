"""Archive ingest on archives built here, checked against a plain reading."""

from __future__ import annotations

import csv
import io
import os
import shutil
import zipfile
from pathlib import Path

import pytest

from flightlens.jobs.ingest import clean_archive_folder, clean_unpacked_csvs, run_cleaning
from flightlens.schema import FLIGHT_COLUMNS, HEADER_FIELDS
from flightlens.sources import archives as ar

WIDE = ["Year", "Month", *HEADER_FIELDS[:4], "OriginCityName", *HEADER_FIELDS[4:], "Distance"]


def _row(values: dict, order: list[str]) -> list[str]:
    return [values.get(c, "") for c in order]


def _member(order: list[str], records: list[dict], crlf: bool, trailing: bool = False) -> bytes:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    w.writerow(order + ([""] if trailing else []))
    for r in records:
        w.writerow(_row(r, order) + ([""] if trailing else []))
    return buf.getvalue().encode("utf-8")


def _record(i: int, **override) -> dict:
    base = {
        "Year": "2008", "Month": "1", "DayOfWeek": str(i % 7 + 1), "FlightDate": "2008-01-0%d" % (i % 9 + 1),
        "UniqueCarrier": "AA", "FlightNum": str(100 + i), "OriginCityName": "Springfield, IL",
        "Origin": "AAA", "Dest": "BBB", "DepTime": "0930", "DepDelay": "5.00", "ArrTime": "1100",
        "ArrDelay": "-3.00", "Flights": "1.00", "Distance": "300",
    }
    base.update(override)
    return base


@pytest.fixture(scope="module")
def archive_tree(tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("landing")
    (root / "2008" / "a").mkdir(parents=True)
    (root / "2008" / "b").mkdir(parents=True)
    # Plain member, CR LF, a city with a comma.
    recs1 = [_record(i) for i in range(5)]
    recs1.append(_record(5, ArrTime=""))  # cancelled: empty kept field
    recs1.append(_record(6, Origin="  "))  # spaces are not empty
    recs1.append(_record(7, UniqueCarrier='Q"X'))  # a quote inside a field
    with zipfile.ZipFile(root / "2008" / "a" / "one.zip", "w") as z:
        z.writestr("one.csv", _member(WIDE, recs1, crlf=True))
        z.writestr("readme.txt", "not a csv")
    # Reordered header, extra empty column, LF, upper-case names, nested member.
    order = list(reversed(WIDE))
    recs2 = [_record(10 + i, Dest="CCC") for i in range(4)]
    text = _member(order, recs2, crlf=False, trailing=True) + b"\n\n"
    with zipfile.ZipFile(root / "2008" / "b" / "TWO.ZIP", "w") as z:
        z.writestr("data/2008/two.CSV", text)
    # A truncated archive (made up for the test: the last bytes are cut off).
    good = io.BytesIO()
    with zipfile.ZipFile(good, "w") as z:
        z.writestr("three.csv", _member(WIDE, [_record(20)], crlf=True))
    (root / "2008" / "three.zip").write_bytes(good.getvalue()[:-30])
    (root / "2008" / "notes.txt").write_text("not an archive")
    return root


def _plain_read(root: Path):
    """Expected rows by a direct reading of the archives."""
    out, unreadable = [], []
    for dirpath, _, files in os.walk(root):
        for name in files:
            if not name.lower().endswith(".zip"):
                continue
            path = os.path.join(dirpath, name)
            try:
                zf = zipfile.ZipFile(path)
                assert zf.testzip() is None
                members = [(n, zf.read(n)) for n in zf.namelist()]
            except Exception:
                unreadable.append(path)
                continue
            for n, data in members:
                if not n.lower().endswith(".csv"):
                    continue
                recs = [r for r in csv.reader(io.StringIO(data.decode(), newline="")) if r]
                header, body = recs[0], recs[1:]
                idx = [header.index(h) for h in HEADER_FIELDS]
                for r in body:
                    out.append((n, tuple(r[i] if i < len(r) else "" for i in idx)))
    return out, unreadable


def test_archive_rows_and_cleaning(spark, archive_tree, scratch):
    listing = ar.list_archives(spark, str(archive_tree))
    assert listing.count() == 3
    parsed = ar.parse_archives(listing)
    expected, unreadable = _plain_read(archive_tree)

    got = sorted(
        (r.member, tuple("" if r[c] is None else r[c] for c in FLIGHT_COLUMNS))
        for r in ar.archive_rows(parsed).collect()
    )
    assert got == sorted(expected)

    kept = sorted((m, v) for m, v in expected if all(v))
    got_clean = sorted((r.member, tuple(r[c] for c in FLIGHT_COLUMNS)) for r in ar.clean_rows(parsed).collect())
    assert got_clean == kept
    assert len(kept) == len(expected) - 1

    assert [r.path.endswith("three.zip") for r in ar.unreadable_archives(parsed).collect()] == [True]
    assert len(unreadable) == 1

    inv = {r.member: (r.data_rows, r.kept_rows) for r in ar.member_inventory(parsed).collect()}
    assert inv == {"one.csv": (8, 7), "data/2008/two.CSV": (4, 4)}


def test_clean_files_match_reported_sizes(spark, archive_tree, scratch):
    run = run_cleaning(spark, ar.list_archives(spark, str(archive_tree)), scratch)
    sizes = spark.read.parquet(run.sizes).orderBy("archive_path", "member").collect()
    written = {}
    for folder in Path(run.clean_csv).glob("source_file=*"):
        parts = list(folder.glob("part-*.csv"))
        assert len(parts) == 1
        written[folder.name] = parts[0].read_bytes()
    assert sorted(len(b) for b in written.values()) == sorted(r.bytes for r in sizes)
    running = 0
    for r in sizes:
        running += r.bytes
        assert r.running_bytes == running
    for data in written.values():
        lines = data.split(b"\r\n")
        assert lines[0] == ",".join(HEADER_FIELDS).encode()
        assert lines[-1] == b""
    one = next(b for name, b in written.items() if "one.csv" in name)
    assert b'"Q""X"' in one and b",  ," in one


def test_unpacked_files_bind_to_their_own_headers(spark, tmp_path, scratch):
    (tmp_path / "a" / "b").mkdir(parents=True)
    recs = [_record(i) for i in range(3)] + [_record(3, ArrTime="")]
    (tmp_path / "one.csv").write_bytes(_member(WIDE, recs, crlf=True))
    reordered = list(reversed(WIDE))
    recs2 = [_record(10 + i, Dest="CCC", OriginCityName='Quincy, "MA"\nUSA') for i in range(2)]
    (tmp_path / "a" / "b" / "TWO.CSV").write_bytes(_member(reordered, recs2, crlf=False))
    (tmp_path / "a" / "notes.txt").write_text("x")
    got = sorted(tuple(r) for r in clean_unpacked_csvs(spark, str(tmp_path), f"{scratch}/out").collect())
    files = {"one.csv": recs[:3], "a/b/TWO.CSV": recs2}
    assert got == sorted((name, *(r[c] for c in HEADER_FIELDS)) for name, rs in files.items() for r in rs)
    assert len(list(Path(f"{scratch}/out/clean").glob("source_file=*/part-*.csv"))) == 2

    (tmp_path / "a" / "three.csv").write_bytes(_member([c for c in WIDE if c != "ArrTime"], recs, crlf=True))
    with pytest.raises(Exception, match="a/three.csv has no column ArrTime"):
        clean_unpacked_csvs(spark, str(tmp_path)).collect()


def test_every_archive_of_a_folder_is_accounted_for(spark, archive_tree, tmp_path, scratch):
    root = tmp_path / "landing"
    shutil.copytree(archive_tree, root)
    with zipfile.ZipFile(root / "2008" / "a" / "texts.zip", "w") as z:
        z.writestr("readme.txt", "no flights")
    found = {r.path: tuple(r)[1:] for r in clean_archive_folder(spark, str(root), f"{scratch}/out").collect()}
    written = {f.parent.name: f.stat().st_size for f in Path(f"{scratch}/out/clean").glob("source_file=*/part-*.csv")}
    size = lambda member: next(n for name, n in written.items() if member in name)
    assert len(written) == 2
    assert found == {
        "2008/a/one.zip": (True, 1, 7, 1, size("one.csv")), "2008/b/TWO.ZIP": (True, 1, 4, 0, size("two.CSV")),
        "2008/a/texts.zip": (True, 0, 0, 0, 0), "2008/three.zip": (False, 0, 0, 0, 0)}


def test_member_with_no_kept_record_gets_a_header_only_file(spark, tmp_path, scratch):
    root = tmp_path / "landing"
    root.mkdir()
    with zipfile.ZipFile(root / "cancelled.zip", "w") as z:
        z.writestr("cancelled.csv", _member(WIDE, [_record(1, DepTime=""), _record(2, ArrDelay="")], crlf=True))
    run = run_cleaning(spark, ar.list_archives(spark, str(root)), scratch)
    (folder,) = list(Path(run.clean_csv).glob("source_file=*"))
    (part,) = list(folder.glob("part-*.csv"))
    assert part.read_bytes() == (",".join(HEADER_FIELDS) + "\r\n").encode()
    (size,) = spark.read.parquet(run.sizes).collect()
    assert size.bytes == len(part.read_bytes())


def test_lookalike_paths_get_separate_clean_files(spark, tmp_path, scratch):
    root = tmp_path / "landing"
    (root / "a").mkdir(parents=True)
    for path in (root / "a" / "b.zip", root / "a_b.zip"):
        with zipfile.ZipFile(path, "w") as z:
            z.writestr("m.csv", _member(WIDE, [_record(1)], crlf=True))
    run = run_cleaning(spark, ar.list_archives(spark, str(root)), scratch)
    folders = list(Path(run.clean_csv).glob("source_file=*"))
    assert len(folders) == 2
    for folder in folders:
        (part,) = list(folder.glob("part-*.csv"))
        assert part.read_bytes().count(b"\r\n") == 2
