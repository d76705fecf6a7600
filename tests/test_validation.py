"""Contracts and validation: rules, error names, normalisation and conformed types.

All rows below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from workforce_reports.functions.expressions import normalize_label
from workforce_reports.operators.contracts import CALLS_CONTRACT, SALES_CONTRACT, Check, Contract, Field
from workforce_reports.operators.validation import validate

CALLS_SCHEMA = "id bigint, area string, calls_made int, calls_successful int"
SALES_SCHEMA = "id bigint, name string, address string, sales_amount double"


def test_normalize_label_cases(spark):
    cases = [
        ("iT", "IT"),
        ("human RESOURCES", "Human resources"),
        ("it ", "It "),
        (" games", " games"),
        ("éCOLE", "École"),
        ("ØRESUND DESK", "Øresund desk"),
        ("HR", "HR"),
        ("hr", "HR"),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, want string")
    got = df.select("want", normalize_label("raw").alias("got"), normalize_label(normalize_label("raw")).alias("again"))
    for r in got.collect():
        assert r["got"] == r["want"]
        assert r["again"] == r["want"]


def test_calls_contract_keeps_and_rejects(spark):
    rows = [
        (11, "Legal", 30, 12),
        (12, "Games", 9, 9),
        (None, "Finance", 7, 3),
        (13, None, 16, 2),
        (0, "it", 1, 1),
        (-3, "hr", -1, None),
        (7, "games", 0, 0),
        (8, "x", 1, 5),
    ]
    v = validate(spark.createDataFrame(rows, CALLS_SCHEMA), CALLS_CONTRACT)
    valid = sorted(v.valid.collect())
    assert [tuple(r) for r in valid] == [(7, "Games", 0, 0), (8, "X", 1, 5), (11, "Legal", 30, 12), (12, "Games", 9, 9)]
    assert v.valid.schema.simpleString() == "struct<id:bigint,area:string,calls_made:bigint,calls_successful:bigint>"
    errors = {r["id"]: list(r["errors"]) for r in v.rejected.collect()}
    assert errors == {
        None: ["id_missing"],
        13: ["area_missing"],
        0: ["id_out_of_range"],
        -3: ["calls_made_out_of_range", "calls_successful_missing", "id_out_of_range"],
    }
    assert v.valid.count() + v.rejected.count() == len(rows)


def test_sales_contract_bounds(spark):
    rows = [
        (1, "A", "1234 AB, Town", 0.0),
        (2, "B", "1234 AB, Town", -0.01),
        (3, "C", "1234 AB, Town", float("nan")),
        (4, "D", "1234 AB, Town", float("inf")),
        (5, "E", "1234 AB, Town", None),
        (6, " ", " ", 10.5),
        (7, None, None, 1.0),
    ]
    v = validate(spark.createDataFrame(rows, SALES_SCHEMA), SALES_CONTRACT)
    assert sorted(r["id"] for r in v.valid.collect()) == [1, 6]
    errors = {r["id"]: list(r["errors"]) for r in v.rejected.collect()}
    assert errors == {
        2: ["sales_amount_out_of_range"],
        3: ["sales_amount_out_of_range"],
        4: ["sales_amount_out_of_range"],
        5: ["sales_amount_missing"],
        7: ["address_missing", "name_missing"],
    }


def test_every_row_invalid_gives_empty_typed_frame(spark):
    df = spark.createDataFrame([(None, None, None, None), (-1, "x", -1, -1)], CALLS_SCHEMA)
    v = validate(df, CALLS_CONTRACT)
    assert v.valid.count() == 0
    assert v.valid.columns == ["id", "area", "calls_made", "calls_successful"]
    assert [r["rejected"] for r in v.summary("calls").collect()] == [2]


def test_string_input_rejects_fractions_and_text(spark):
    df = spark.createDataFrame(
        [("1", "IT", "5", "3"), ("2", "IT", "5.5", "3"), ("3", "IT", "twelve", "1"), ("4", "IT", "5.0", "1")],
        "id string, area string, calls_made string, calls_successful string",
    )
    v = validate(df, CALLS_CONTRACT)
    assert [tuple(r) for r in v.valid.collect()] == [(1, "IT", 5, 3)]
    errors = {r["id"]: list(r["errors"]) for r in v.rejected.collect()}
    assert errors == {"2": ["calls_made_wrong_type"], "3": ["calls_made_wrong_type"], "4": ["calls_made_wrong_type"]}


def test_fractional_numbers_for_integer_fields_are_rejected(spark):
    df = spark.createDataFrame([(1, "IT", 5.5, 1.0), (2, "IT", 5.0, 1.0)], "id bigint, area string, calls_made double, calls_successful double")
    v = validate(df, CALLS_CONTRACT)
    assert [r["id"] for r in v.valid.collect()] == [2]
    assert [list(r["errors"]) for r in v.rejected.collect()] == [["calls_made_wrong_type"]]


def test_float_contract_reproduces_single_precision_amounts(spark):
    df = spark.createDataFrame([(1, "N", "A", 99653.96)], SALES_SCHEMA)
    assert validate(df, SALES_CONTRACT).valid.collect()[0]["sales_amount"] == 99653.96
    as_float = SALES_CONTRACT.replace_field(Field("sales_amount", "float", minimum=0, finite=True))
    single = validate(df, as_float).valid.select(F.col("sales_amount").cast("double")).collect()[0][0]
    assert single == 99653.9609375


def test_custom_contract_with_check_and_normaliser(spark):
    contract = Contract(
        "custom",
        (Field("id", "bigint", minimum=0, exclusive_minimum=True), Field("area", "string", normalize=F.trim),
         Field("calls_made", "bigint", minimum=0, maximum=1000), Field("calls_successful", "bigint", minimum=0)),
        (Check("successes_within_calls", lambda: F.col("calls_successful") <= F.col("calls_made")),),
    )
    df = spark.createDataFrame([(1, " a ", 3, 2), (2, "b", 3, 4), (3, "c", 2000, 1), (4, "d", None, 1)], CALLS_SCHEMA)
    v = validate(df, contract)
    assert [tuple(r) for r in v.valid.collect()] == [(1, "a", 3, 2)]
    errors = {r["id"]: list(r["errors"]) for r in v.rejected.collect()}
    assert errors == {
        2: ["successes_within_calls"],
        3: ["calls_made_out_of_range"],
        4: ["calls_made_missing", "successes_within_calls"],
    }
    summary = v.rule_summary("custom").collect()[0]
    assert (summary["rows"], summary["valid"], summary["rejected"]) == (4, 1, 3)
    assert summary["errors"]["successes_within_calls"] == 2


def test_valid_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/calls"
    spark.createDataFrame([(1, "IT", 1, 1)], CALLS_SCHEMA).write.parquet(path)
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = validate(spark.read.parquet(path), CALLS_CONTRACT).valid._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThan(id,0)" in plan
    assert "GreaterThanOrEqual(calls_made,0)" in plan
    assert "GreaterThanOrEqual(calls_successful,0)" in plan


def test_valid_plus_rejected_equals_input_on_odd_rows(spark, tables_root):
    for table, contract in (("staff_calls", CALLS_CONTRACT), ("staff_sales", SALES_CONTRACT)):
        df = spark.read.parquet(f"{tables_root}/odd/{table}.parquet")
        v = validate(df, contract)
        assert v.valid.count() + v.rejected.count() == df.count()
        assert v.rejected.where(F.size("errors") == 0).count() == 0


def test_nan_is_not_out_of_range_for_unbounded_double(spark):
    contract = Contract("any", (Field("x", "double"),))
    df = spark.createDataFrame([(math.nan,), (1.0,)], "x double")
    assert validate(df, contract).valid.count() == 2


def test_custom_contract_query_counts_add_up(spark, tables_root):
    from workforce_reports.plans import queries as Q

    tables_dir = f"{tables_root}/odd"
    out = {r["dataset"]: r for r in Q.validate_with_custom_contract(spark, tables_dir).collect()}
    assert set(out) == {"staff_calls", "staff_sales", "csv_lines"}
    for name, row in out.items():
        assert row["rows"] == spark.read.parquet(f"{tables_dir}/{name}.parquet").count()
        assert row["valid"] + row["rejected"] == row["rows"]
        assert row["rejected"] <= sum(row["errors"].values())
    calls = spark.read.parquet(f"{tables_dir}/staff_calls.parquet")
    over = calls.where("calls_successful > calls_made").count()
    assert out["staff_calls"]["errors"]["calls_successful_above_made"] == over + calls.where(
        "calls_successful is null or calls_made is null"
    ).count()
    blank = calls.where("area is not null and trim(area) = ''").count()
    assert out["staff_calls"]["errors"]["area_blank"] == blank + calls.where("area is null").count()


def test_contract_from_plain_data(spark):
    from workforce_reports.operators.contracts import contract_from_spec

    spec = {
        "name": "calls_from_config",
        "fields": [
            {"name": "id", "type": "bigint", "minimum": 0, "exclusive_minimum": True},
            {"name": "area", "type": "string", "normalize": "department"},
            {"name": "calls_made", "type": "bigint", "minimum": 0},
            {"name": "calls_successful", "type": "bigint", "minimum": 0, "required": False},
        ],
        "checks": [{"name": "successes_within_calls", "sql": "calls_successful <= calls_made"}],
    }
    contract = contract_from_spec(spec)
    df = spark.createDataFrame([(1, "iT", 3, 1), (2, "hr", 3, 9), (3, "x", 3, None)], CALLS_SCHEMA)
    v = validate(df, contract)
    assert [tuple(r) for r in v.valid.collect()] == [(1, "IT", 3, 1)]
    assert {r["id"]: list(r["errors"]) for r in v.rejected.collect()} == {
        2: ["successes_within_calls"],
        3: ["successes_within_calls"],
    }
    with pytest.raises(ValueError):
        contract_from_spec({"name": "x", "fields": [{"name": "a", "type": "string", "normalize": "nope"}]})


def test_values_are_cleaned_before_their_rules_apply(spark):
    from pyspark.sql import functions as F

    from workforce_reports.operators.contracts import Contract, Field

    contract = Contract(
        "cleaned",
        (
            Field("name", "string", normalize=lambda c: F.nullif(F.trim(c), F.lit(""))),
            Field("amount", "int", minimum=10, normalize=lambda c: F.regexp_replace(c, "[.]", "")),
        ),
    )
    v = validate(spark.createDataFrame([(" a ", "1.000"), ("  ", "20"), ("b", "0.9"), ("c", "x")], "name string, amount string"), contract)
    assert [tuple(r) for r in v.valid.collect()] == [("a", 1000)]
    assert {(r["name"], r["amount"]): list(r["errors"]) for r in v.rejected.collect()} == {
        ("  ", "20"): ["name_missing"], ("b", "0.9"): ["amount_out_of_range"], ("c", "x"): ["amount_wrong_type"],
    }
