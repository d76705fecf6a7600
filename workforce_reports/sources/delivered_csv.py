"""Typed scans of delivered CSV files.

Deliveries have a header line whose names vary between senders, so columns
are bound by position to a fixed layout.  Every field is first read as text
and then parsed strictly (see ``functions.parsing``): a value that does not
parse becomes null, which the contracts report as missing.  Surplus trailing
fields are ignored and missing trailing fields are null.

Two entry points share the same layouts and parsing:

- ``parse_csv_lines`` parses a table of raw lines (``file_name``,
  ``line_no``, ``line``) with ``from_csv``, so it runs as a projection on
  any number of files in parallel.
- ``read_delivered_csv`` reads CSV files from storage with Spark's CSV
  reader and labels each row with its file's base name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_reports.functions.parsing import parse_decimal_text, parse_integer_text


@dataclass(frozen=True)
class Layout:
    """Positional CSV layout: ``(name, kind)`` pairs where kind is bigint, int, double or string."""

    name: str
    file_prefix: str
    fields: tuple[tuple[str, str], ...]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"`{name}` string" for name, _ in self.fields)

    def typed_columns(self, struct: Column) -> list[Column]:
        out = []
        for name, kind in self.fields:
            text = struct[name]
            if kind in ("bigint", "int"):
                value = parse_integer_text(text, kind)
            elif kind == "double":
                value = parse_decimal_text(text)
            else:
                value = text
            out.append(value.alias(name))
        return out


# Call files: employee id (64-bit), department, calls made, successful calls.
CALLS_LAYOUT = Layout(
    "calls",
    "calls_raw_",
    (("id", "bigint"), ("area", "string"), ("calls_made", "int"), ("calls_successful", "int")),
)

# Sales files: employee id (64-bit), name, address, sales amount.
SALES_LAYOUT = Layout(
    "sales",
    "sales_raw_",
    (("id", "bigint"), ("name", "string"), ("address", "string"), ("sales_amount", "double")),
)

# CSV dialect of the deliveries: comma separated, double quotes around fields
# that contain commas, no trimming, empty field is null.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def dataset_label(file_name: Column) -> Column:
    """A delivered file's dataset label: its base name without the ``.csv`` suffix."""
    base = F.regexp_extract(file_name, r"([^/\\]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def is_data_line(line_no: Column, line: Column) -> Column:
    """Line 1 is the header; empty lines carry no row."""
    return (line_no > 1) & (line != "")


def parse_csv_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the data lines of files whose name starts with the layout's prefix.

    Returns ``dataset``, ``line_no``, the layout's typed fields and ``line``
    (the raw text, for quarantine).  One row per non-empty data line.
    """
    data = lines.where(
        F.col("file_name").startswith(layout.file_prefix) & is_data_line(F.col("line_no"), F.col("line"))
    )
    parsed = F.from_csv(F.col("line"), layout.text_schema, CSV_OPTIONS)
    return data.select(
        dataset_label(F.col("file_name")).alias("dataset"),
        F.col("line_no"),
        parsed.alias("_fields"),
        F.col("line"),
    ).select("dataset", "line_no", *layout.typed_columns(F.col("_fields")), "line")


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Data lines per delivered file, ``dataset`` and ``rows``; a header-only file has 0."""
    return lines.groupBy(dataset_label(F.col("file_name")).alias("dataset")).agg(
        F.count_if(is_data_line(F.col("line_no"), F.col("line"))).alias("rows")
    )


def read_delivered_csv(spark: SparkSession, path: str | list[str], layout: Layout) -> DataFrame:
    """Read delivered CSV files from storage with a fixed positional layout.

    The header line is skipped whatever its names.  Returns ``dataset`` (the
    file's base name without ``.csv``) followed by the layout's typed fields.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .schema(layout.text_schema)
        .csv(path)
    )
    text = F.struct(*[F.col(name) for name, _ in layout.fields])
    return raw.select(
        dataset_label(F.col("_metadata.file_name")).alias("dataset"),
        *layout.typed_columns(text),
    )
