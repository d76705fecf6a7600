"""Parsing delivered CSV files, checked against Python's csv module line by line.

The dirty lines in the hand-made files below are made up for the tests.
"""

from __future__ import annotations

import csv
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from workforce_reports.sources import delivered_csv as dcsv

INT_RE = re.compile(r"^-?[0-9]+$")
DEC_RE = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _int(text, bits):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _dec(text):
    if text is None:
        return None
    if text == "NaN":
        return math.nan
    if text == "Infinity":
        return math.inf
    return float(text) if DEC_RE.match(text) else None


def _fields(line, n):
    values = next(csv.reader([line]))
    values = [v if v != "" else None for v in values[:n]]
    return values + [None] * (n - len(values))


def _expected(lines, layout):
    out = []
    for file_name, line_no, line in lines:
        if not file_name.startswith(layout.file_prefix) or line_no == 1 or line == "":
            continue
        values = _fields(line, len(layout.fields))
        typed = []
        for (_, kind), v in zip(layout.fields, values):
            typed.append(_int(v, 64 if kind == "bigint" else 32) if kind in ("bigint", "int")
                         else _dec(v) if kind == "double" else v)
        out.append((file_name[:-4], line_no, *typed))
    return out


def _norm(row):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("layout", [dcsv.CALLS_LAYOUT, dcsv.SALES_LAYOUT], ids=["calls", "sales"])
def test_parse_csv_lines_matches_python_csv(spark, tables_root, scale, layout):
    lines_df = spark.read.parquet(f"{tables_root}/{scale}/csv_lines.parquet")
    got = sorted(_norm(tuple(r)) for r in dcsv.parse_csv_lines(lines_df, layout).drop("line").collect())
    lines = [tuple(r) for r in lines_df.collect()]
    want = sorted(_norm(r) for r in _expected(lines, layout))
    assert got == want


def test_dirty_lines(spark):
    lines = [
        ("calls_raw_1.csv", 1, "employee,department,made,successful"),
        ("calls_raw_1.csv", 2, '5,"games, south",16,12'),
        ("calls_raw_1.csv", 3, "6,Games,5.0,1"),
        ("calls_raw_1.csv", 4, " 7,Games,1e3,1"),
        ("calls_raw_1.csv", 5, "8,Games,3000000000,1"),
        ("calls_raw_1.csv", 6, "9,Legal north,51,34,extra"),
        ("calls_raw_1.csv", 7, "10,Payroll central,37"),
        ("calls_raw_1.csv", 8, ""),
        ("sales_raw_1.csv", 1, "ID,Name,Address,Sales"),
        ("sales_raw_1.csv", 2, '1,A,"1060 PW, Town",€ 120'),
        ("sales_raw_1.csv", 3, '2,B,"1060 PW, Town","1.234,56"'),
        ("sales_raw_1.csv", 4, '3,C,"1060 PW, Town",NaN'),
        ("sales_raw_1.csv", 5, '4,D,"  1060 PW, Town  ",-0.01'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    calls = {r["line_no"]: tuple(r)[2:6] for r in dcsv.parse_csv_lines(df, dcsv.CALLS_LAYOUT).collect()}
    assert calls == {
        2: (5, "games, south", 16, 12),
        3: (6, "Games", None, 1),
        4: (None, "Games", None, 1),
        5: (8, "Games", None, 1),
        6: (9, "Legal north", 51, 34),
        7: (10, "Payroll central", 37, None),
    }
    sales = {r["line_no"]: (r["address"], r["sales_amount"]) for r in dcsv.parse_csv_lines(df, dcsv.SALES_LAYOUT).collect()}
    assert sales[2] == ("1060 PW, Town", None) and sales[3] == ("1060 PW, Town", None)
    assert math.isnan(sales[4][1])
    assert sales[5] == ("  1060 PW, Town  ", -0.01)
    labels = {r["dataset"] for r in dcsv.parse_csv_lines(df, dcsv.SALES_LAYOUT).collect()}
    assert labels == {"sales_raw_1"}


def test_read_delivered_csv_files(spark, scratch):
    folder = f"{scratch}/in"
    import os

    os.makedirs(folder)
    with open(f"{folder}/calls_raw_7.csv", "w", encoding="utf-8") as fh:
        fh.write('employee,department,made,successful\n1,"it, north",5,3\n2,HR,n/a,1\n3,Games,4,2,extra\n4,Games\n')
    df = dcsv.read_delivered_csv(spark, f"{folder}/calls_raw_7.csv", dcsv.CALLS_LAYOUT)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("calls_raw_7", 1, "it, north", 5, 3),
        ("calls_raw_7", 2, "HR", None, 1),
        ("calls_raw_7", 3, "Games", 4, 2),
        ("calls_raw_7", 4, "Games", None, None),
    ]


def test_label_uses_base_name(spark):
    df = spark.createDataFrame([("/a/b/calls.csv",), ("C:\\x\\sales.csv",)], "p string")
    assert [r[0] for r in df.select(dcsv.dataset_label(df["p"])).collect()] == ["calls", "sales"]


def test_csv_summary_counts_every_file(spark, scratch):
    from workforce_reports.plans import queries as Q

    lines = [
        ("calls_raw_1.csv", 1, "id,area,calls_made,calls_successful"),
        ("calls_raw_1.csv", 2, "1,IT,3,1"),
        ("calls_raw_1.csv", 3, "2,IT,x,1"),
        ("calls_raw_1.csv", 4, ""),
        ("calls_raw_2.csv", 1, "id,area,calls_made,calls_successful"),
        ("sales_raw_1.csv", 1, "id,name,address,sales_amount"),
        ("sales_raw_1.csv", 2, '1,A,"1234 AB, Town",5.00'),
    ]
    tables = f"{scratch}/tables"
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{tables}/csv_lines.parquet")
    got = sorted(tuple(r) for r in Q.csv_validation_summary(spark, tables).collect())
    assert got == [("calls_raw_1", 2, 1, 1), ("calls_raw_2", 0, 0, 0), ("sales_raw_1", 1, 1, 0)]
    rejected = [(r["dataset"], r["line_no"], r["line"], list(r["errors"])) for r in Q.csv_rejected_rows(spark, tables).collect()]
    assert rejected == [("calls_raw_1", 3, "2,IT,x,1", ["calls_made_missing"])]


FIELD_TEXT = "abc XYZ0123456789-.,é€ "


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.lists(st.tuples(st.text(alphabet=FIELD_TEXT, max_size=8), st.booleans()), min_size=0, max_size=6),
        min_size=1,
        max_size=25,
    )
)
def test_random_lines_parse_like_python_csv(spark, rows):
    # Fields are quoted when they hold a comma, and otherwise at random; none holds a quote.
    lines = [("calls_raw_9.csv", 1, "id,area,calls_made,calls_successful")]
    for i, fields in enumerate(rows):
        text = ",".join(f'"{f}"' if ("," in f or quoted) else f for f, quoted in fields)
        lines.append(("calls_raw_9.csv", i + 2, text))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = sorted(_norm(tuple(r)) for r in dcsv.parse_csv_lines(df, dcsv.CALLS_LAYOUT).drop("line").collect())
    want = sorted(_norm(r) for r in _expected(lines, dcsv.CALLS_LAYOUT))
    assert got == want


def test_backslash_before_a_closing_quote_and_trailing_carriage_return(spark):
    from workforce_reports.sources.delivered_csv import CALLS_LAYOUT, parse_csv_lines

    lines = spark.createDataFrame(
        [("calls_raw_1.csv", 2, '6,"a\\",3,1'), ("calls_raw_1.csv", 3, "7,b,3,1\r")], "file_name string, line_no bigint, line string"
    )
    got = {r["line_no"]: (r["id"], r["area"], r["calls_made"], r["calls_successful"]) for r in parse_csv_lines(lines, CALLS_LAYOUT).collect()}
    assert got == {2: (6, "a\\", 3, 1), 3: (7, "b", 3, None)}
