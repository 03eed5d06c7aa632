"""Parsing delivered files: Spark's results against a brute-force parse with Python's csv module."""

import csv
import datetime as dt
import io
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rollcall.sources.files import NULL_TOKENS, bad_records, delimited_values, detect_dialects, parse_files

DELIMS = [",", "\t", ";", "|"]


def brute_force(content: bytes):
    """(encoding, delimiter, bom, header, [(record_no, fields)]) the way the rules state it."""
    bom = content.startswith(b"\xef\xbb\xbf")
    body = content[3:] if bom else content
    try:
        text, enc = body.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        text, enc = body.decode("latin-1"), "latin-1"
    first = text.split("\n")[0].split("\r")[0]
    delim = max(DELIMS, key=lambda c: (first.count(c), -DELIMS.index(c)))
    recs = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delim) if r != []]
    return enc, delim, bom, recs[0], list(enumerate(recs[1:], start=1))


def files_frame(spark, contents):
    rows = [(i + 1, "DX", f"F{i}.txt", dt.datetime(2025, 10, 1), bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, district_code string, file_name string, "
                                       "received_at timestamp, content binary")


def check(spark, files_df, contents_by_id):
    parsed = parse_files(spark, files_df)
    dialects = {r.file_id: r for r in parsed.dialects.collect()}
    values = {}
    for r in delimited_values(parsed).collect():
        values[(r.file_id, r.record_no, r.column_no)] = (r.column_name, r.value)
    bad = {(r.file_id, r.record_no): (r.n_fields, r.n_header, r.action) for r in bad_records(parsed).collect()}
    want_values, want_bad = {}, {}
    for fid, content in contents_by_id.items():
        enc, delim, bom, header, recs = brute_force(content)
        d = dialects[fid]
        assert (d.encoding, d.delimiter, d.has_bom) == (enc, delim, bom), fid
        names = [h.strip().lower() for h in header]
        for no, fields in recs:
            if len(fields) != len(header):
                want_bad[(fid, no)] = (len(fields), len(header), "dropped" if len(fields) > len(header) else "padded")
            if len(fields) > len(header):
                continue
            for j, name in enumerate(names):
                v = fields[j] if j < len(fields) else None
                want_values[(fid, no, j + 1)] = (name, None if v in NULL_TOKENS else v)
    assert bad == want_bad
    assert values == want_values


# Made up for the test: a tab file with byte-order mark, padded upper-case
# headers, Latin-1 text, a quoted line break, short and long rows, blank lines.
EDGE_TAB = ("﻿ ID \tNAME\tNOTE\r\n007\tJosé\t\"two\r\nlines\"\r\n\r\n"
            "008\tAna\r\n009\tBo\tx\ty\tz\r\n010\t\"q\"\"t\"\tNA\r\n").encode("utf-8")
EDGE_LATIN = "a;b;c\n1;François;\n\n2;;n/a\n3;x;y;z\n".encode("latin-1")
EDGE_PIPE = b'"x|y"|b\n"1|2"|3\n4|"5"\n'


def test_made_up_files(spark):
    contents = {1: EDGE_TAB, 2: EDGE_LATIN, 3: EDGE_PIPE}
    check(spark, files_frame(spark, list(contents.values())), contents)


def test_leading_zeros_survive(spark):
    parsed = parse_files(spark, files_frame(spark, [EDGE_TAB]))
    v = delimited_values(parsed).where((F.col("record_no") == 1) & (F.col("column_no") == 1)).first()
    assert (v.column_name, v.value) == ("id", "007")


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_delivered_files(spark, dataset):
    root = data_dir(dataset)
    path = os.path.join(root, "extract_files.parquet")
    con = duckdb.connect()
    contents = {fid: bytes(c) for fid, c in con.execute(f"SELECT file_id, content FROM '{path}'").fetchall()}
    check(spark, spark.read.parquet(path), contents)


def test_dialect_tie_prefers_comma(spark):
    df = files_frame(spark, [b"a,b\tc\n1,2\t3\n", b"abc\n1\n", b"a|b;c\n"])
    got = [r.delimiter for r in detect_dialects(df).orderBy("file_id").collect()]
    assert got == [",", ",", ";"]


# Made up for the test: both line endings in one file, empty lines before the
# header, a header with a quoted line break, and no final line break.
ENDINGS = [b"a,b\r\n1,2\n3,4\r\n", b"a,b\n1,2\r\n", b"\r\n\na\n1\n2", b'"first\nname",b\r\n1,"x\r\ny"\r\n2,3']


def test_line_endings_and_headers(spark):
    contents = dict(enumerate(ENDINGS, start=1))
    check(spark, files_frame(spark, ENDINGS), contents)


# Made up for the test: quote marks within fields, in headers and after a closing one.
QUOTES = [b'id,size,note\r\n1,5" pipe\r\n2,a "b" c,x\r\n3,"q ""in"" q","two\r\nlines"\r\n', b'id,size "cm,x\n1,2,3\n4,5,6\n',
          b'a,b\n"abc"def,"1"\n"x,""y"" z", "x"\n4,x""\n"5",""\n', b'a;b\r\n1;"x;""y"\r\n"2"3;3"4"5\r\n', b'a|b\n1|""\n"|"|"""|"""\n']


def test_quote_marks(spark):
    check(spark, files_frame(spark, QUOTES), dict(enumerate(QUOTES, start=1)))


def test_large_file(spark):
    """Five megabytes with LF line ends and quoted fields: time must not grow with the square of the size."""
    rows = [f'{i},"name {i}","some, ""quoted"" {"x" * (i % 40)}"' for i in range(100_000)]
    parsed = parse_files(spark, files_frame(spark, ["\n".join(['"id","name","note"', *rows]).encode()]))
    last = {r.column_name: r.value for r in delimited_values(parsed).where("record_no = 100000").collect()}
    assert last == {"id": "99999", "name": "name 99999", "note": 'some, "quoted" ' + "x" * 39}


def test_empty_file_and_no_files(spark):
    assert delimited_values(parse_files(spark, files_frame(spark, [b""]))).count() == 0
    none = parse_files(spark, files_frame(spark, []))
    assert delimited_values(none).count() == bad_records(none).count() == none.headers.count() == 0


@pytest.mark.parametrize("column", ["student_id", "grade"])
def test_missing_required_column_is_named(spark, column):
    from rollcall.profiles import builtin_profiles, student_key_column
    from rollcall.sources.roles import check_columns, required_columns

    profile = next(p for p in builtin_profiles().values() if student_key_column(p) == "student_id")
    required = required_columns(profile)["student_schedule"]
    schedule = spark.createDataFrame([], "student_id string, grade string, teacher_id string")
    check_columns(schedule, "student_schedule", required)
    with pytest.raises(ValueError, match=f"student_schedule.*{column}"):
        check_columns(schedule.drop(column), "student_schedule", required)


def test_delivered_columns_are_checked(spark, tmp_path):
    """Made-up files: a repeated header name, null tokens, blank and missing fields, and roles without a file."""
    from rollcall.sources.roles import delivery_column_check

    content = b"Teacher ID,Last Name,last name ,School Number\nT1,NA,x,\nT2, ,y\nT3,Ray,z,custom\nT4,a,b,c,too long\n"
    when = dt.datetime(2026, 1, 1)
    spark.createDataFrame([("D1", "district74", "files"), ("D2", "standard", "tables")],
                          "district_code string, profile string, delivery string").write.parquet(f"{tmp_path}/districts.parquet")
    spark.createDataFrame([(1, "D1", "StaffInformation.txt", when, content)],
                          "file_id long, district_code string, file_name string, received_at timestamp, content binary"
                          ).write.parquet(f"{tmp_path}/extract_files.parquet")
    rows = delivery_column_check(spark, str(tmp_path)).collect()
    assert {r["district_code"] for r in rows} == {"D1"}
    got = {(r["role"], r["column_name"]): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows)
    assert {k: v for k, v in got.items() if v[0]} == {
        ("staff_info", "teacher id"): (True, 3, 0), ("staff_info", "last name"): (True, 2, 1), ("staff_info", "school number"): (True, 1, 0)}
    assert ("emergency_contacts", "surname") in got and ("emergency_contacts", "last name") not in got
    own = {(r["role"], r["column_name"]): r["blanked"] for r in delivery_column_check(spark, str(tmp_path), ["custom"]).collect()}
    assert own["staff_info", "school number"] == 1 and own["staff_info", "last name"] == 0
