"""CSV files on disk: quoting, line breaks, malformed rows, repeated headers, positions."""

from __future__ import annotations

import os

from lotlens.sources import csv_files as C

# A made-up drop: a doubled quote, a quoted line break, a short and a long row, a repeated header.
SAMPLE = 'a,b,c\n1,"x ""q"", y",3\n2,"l1\nl2",4\n5,6\n7,8,9,10\na,b,c\n'


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_records_by_name(spark, scratch):
    folder = os.path.join(scratch, "csv")
    _write(folder, "one.csv", SAMPLE)
    rows = sorted(tuple(r)[1:] for r in C.read_csv_by_name(spark, folder, ("a", "b", "c")).collect())
    assert rows == [(1, "1", 'x "q", y', "3"), (2, "2", "l1\nl2", "4")]
    problems = sorted((r["record_no"], r["reason"]) for r in C.csv_problems(spark, folder).collect())
    assert problems == [(3, "short"), (4, "long")]


def test_empty_header_only_and_missing_column(spark, scratch):
    folder = os.path.join(scratch, "csv2")
    _write(folder, "empty.csv", "")
    _write(folder, "header.csv", "a,b,c\n")
    _write(folder, "other.csv", "a,x\n1,2\n")
    assert C.read_csv_by_name(spark, folder, ("a", "b"), required=("a", "b")).count() == 0
    reasons = [r["reason"] for r in C.csv_problems(spark, folder, required=("a", "b")).collect()]
    assert reasons == ["lacks b"]


def test_by_position_on_wide_file(spark, scratch):
    folder = os.path.join(scratch, "csv3")
    header = ",".join(f"c{i}" for i in range(66))
    row = ",".join(f"v{i}" for i in range(66))
    _write(folder, "wide.csv", f"{header}\n{row}\n1,2\n")
    got = [tuple(r)[1:] for r in C.read_csv_by_position(
        spark, folder, {"make_name": 42, "model_name": 45, "price": 48, "year": 65}).collect()]
    assert got == [(1, "v42", "v45", "v48", "v65")]


def test_inferred_reader(spark, scratch):
    folder = os.path.join(scratch, "csv4")
    _write(folder, "typed.csv", "n,x,s\n1,2.5,a\n2,3.0,b\n")
    df = C.read_csv_inferred(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema] == ["int", "double", "string"]
