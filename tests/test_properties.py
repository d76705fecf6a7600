"""Properties: normalisation against a Python statement of the rule, and results that do not
depend on partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from workforce_reports.functions.expressions import normalize_label
from workforce_reports.operators import reports
from workforce_reports.operators.contracts import CALLS_CONTRACT, SALES_CONTRACT
from workforce_reports.operators.validation import validate

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ éÉøØüÜçÇ0123456789-,"


def python_rule(s: str) -> str:
    """The normalisation rule in plain Python."""
    if s.lower() in ("it", "hr"):
        return s.upper()
    return s[:1].upper() + s[1:].lower()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_normalize_label_matches_python_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(normalize_label("raw")).collect()]
    assert got == [python_rule(v) for v in values]


def _breakdown(spark, tables_dir, partitions):
    calls = spark.read.parquet(f"{tables_dir}/staff_calls.parquet").repartition(partitions)
    sales = spark.read.parquet(f"{tables_dir}/staff_sales.parquet").repartition(partitions)
    view = reports.employee_view(validate(calls, CALLS_CONTRACT).valid, validate(sales, SALES_CONTRACT).valid)
    return [tuple(r) for r in reports.department_breakdown(view).collect()]


def test_breakdown_does_not_depend_on_partitioning(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.1"
    one = _breakdown(spark, tables_dir, 1)
    many = _breakdown(spark, tables_dir, 13)
    assert one == many


values = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
amounts = st.one_of(st.none(), st.sampled_from([0.0, -0.01, 1.5, float("nan"), float("inf"), 250000.0]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(values, st.one_of(st.none(), st.sampled_from(["it", " HR", "x"])), values, values), max_size=30),
    st.lists(st.tuples(values, st.one_of(st.none(), st.just("n")), st.one_of(st.none(), st.just("a")), amounts), max_size=30),
)
def test_every_row_is_valid_or_rejected_once(spark, calls_rows, sales_rows):
    calls = spark.createDataFrame(calls_rows, "id bigint, area string, calls_made int, calls_successful int")
    sales = spark.createDataFrame(sales_rows, "id bigint, name string, address string, sales_amount double")
    for df, contract, rows in ((calls, CALLS_CONTRACT, calls_rows), (sales, SALES_CONTRACT, sales_rows)):
        v = validate(df, contract)
        valid, rejected = v.valid.count(), v.rejected.collect()
        assert valid + len(rejected) == len(rows)
        assert all(len(r["errors"]) > 0 and list(r["errors"]) == sorted(set(r["errors"])) for r in rejected)
        summary = v.summary("x").collect()[0]
        assert (summary["rows"], summary["valid"], summary["rejected"]) == (len(rows), valid, len(rejected))
