"""Topics stored as folders, damaged messages, and archives with unusual text."""

import io
import math
import zipfile

from flightlens.functions import key_id, shortest_decimal
from flightlens.jobs.ingest import clean_unpacked_csvs
from flightlens.schema import HEADER_FIELDS, HEADER_LINE
from flightlens.sources.archives import archive_rows, clean_file_name, member_inventory, parse_archives
from flightlens.sources.messages import parse_flight_lines

LINE = "1,2008-01-0{},AA,{},AAA,BBB,0900,{},1000,{},1.00"


def write_topic(spark, folder: str, lines: list[str], files: int) -> None:
    rows = [(0, i, None, line, None) for i, line in enumerate(lines)]
    topic = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_key string, msg_value string, msg_time timestamp")
    topic.repartition(files).write.parquet(f"{folder}/flight_messages.parquet")


def test_damaged_messages_give_null_fields(spark):
    # Numbers in forms that only a programming language takes, and a line of 25,000 fields.
    bad = ["5D", "12f", "0x1p3", "Infinity", "NaN", "1e5x"]
    lines = [LINE.format(1, i, text, "1.5") for i, text in enumerate(bad)]
    lines += [LINE.format(1, 90, "2.00", ".5") + ",x" * 25_000, '1,2008-01-01,"A,""A",91,AAA,BBB,0900,+3,1000,1e1,1,more']
    got = {r["flight_num"]: r for r in parse_flight_lines(spark.createDataFrame([(line,) for line in lines], "msg_value string")).collect()}
    assert len(got) == len(lines) and all(got[str(i)]["dep_delay"] is None and got[str(i)]["arr_delay"] == 1.5 for i in range(len(bad)))
    assert (got["90"]["dep_delay"], got["90"]["arr_delay"], got["90"]["flights"]) == (2.0, 0.5, 1.0)
    assert (got["91"]["carrier"], got["91"]["dep_delay"], got["91"]["arr_delay"]) == ('A,"A', 3.0, 10.0)


def test_keys_show_which_part_is_empty(spark):
    df = spark.createDataFrame([(None, "ABC"), ("ABC", None)], "a string, b string")
    assert {r[0] for r in df.select(key_id("a", "b")).collect()} == {":ABC", "ABC:"}


def test_shortest_decimals_read_back(spark):
    values = [45.0, -3.5, 0.1 + 0.2, 1 / 3, 100 / 7, 1e-5, 123456789.125, 0.0, 2.675, 1e15 / 7]
    got = spark.createDataFrame([(v,) for v in values] + [(None,), (math.nan,)], "v double").select("v", shortest_decimal("v").alias("t")).collect()
    for r in got[: len(values)]:
        assert float(r["t"]) == r["v"] and len(r["t"].lstrip("-0.").replace(".", "")) <= len(repr(r["v"]).replace(".", "")) and "." in r["t"]
    assert [r["t"] for r in got[len(values) :]] == [None, None]


def archive(text: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("flights.csv", text)
    return out.getvalue()


def test_archive_text_is_read_as_written(spark):
    # Invented records: a lone CR inside a field, a byte that is not UTF-8, and a very deep path.
    record = LINE.format(1, 7, "5.00", "6.00")
    content = archive(f"{HEADER_LINE}\r\n{record.replace('AAA', 'A' + chr(13) + 'A')}\r\n".encode() + record.replace("BBB", "B\xe9").encode("latin-1") + b"\n")
    path = "/deep" * 60 + "/a.zip"
    table = spark.createDataFrame([(path, len(content), bytearray(content))], "path string, length long, content binary")
    parsed = parse_archives(table)
    assert sorted((r["origin"], r["dest"]) for r in archive_rows(parsed).collect()) == [("A\rA", "BBB"), ("AAA", "B\xe9")]
    assert tuple(member_inventory(parsed).first())[2:] == (2, 2)
    assert len(parsed.where("kind = 'member'").select(clean_file_name()).first()[0]) < 130


def test_unpacked_files_may_have_any_number_of_columns(spark, tmp_path):
    names = [*(f"x{i}" for i in range(300)), *HEADER_FIELDS]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(["7"] * len(names)) + "\n")
    assert [r["flight_num"] for r in clean_unpacked_csvs(spark, str(tmp_path)).collect()] == ["7"]


def test_unpacked_files_may_be_larger_than_one_value(spark, tmp_path):
    # Invented records; the limits stand for those that a very large file meets.
    limits = {"spark.sql.sources.binaryFile.maxLength": "100", "spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    record = lambda n, origin="AAA": LINE.format(1, n, "5.00", "6.00").replace("AAA", origin)
    (tmp_path / "a b+%20.csv").write_bytes("\r\n".join(["\ufeff" + HEADER_LINE, *(record(n, '"A\n\n\u00e9"') for n in range(40))]).encode())
    (tmp_path / "latin.csv").write_bytes("\n".join([HEADER_LINE, record(7, "A\rA"), record(8, "\u00c3\u00a9"), record(9, "\u00e9")]).encode("latin-1"))
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        got = [(r["csv_file"], r["flight_num"], r["origin"]) for r in clean_unpacked_csvs(spark, str(tmp_path), str(tmp_path / "out")).collect()]
        members = {r["member"] for r in spark.read.parquet(str(tmp_path / "out" / "inventory")).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    large = [("a b+%20.csv", str(n), "A\n\n\u00e9") for n in range(40)]
    assert sorted(got) == sorted([*large, ("latin.csv", "7", "A\rA"), ("latin.csv", "8", "\u00c3\u00a9"), ("latin.csv", "9", "\u00e9")])
    assert members == {"a b+%20.csv", "latin.csv"}
