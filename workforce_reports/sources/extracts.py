"""Readers for the extract tables.

Extracts arrive as Parquet tables named after their source: ``staff_calls``,
``staff_sales`` (already typed, unparseable values null) and ``csv_lines``
(raw CSV deliveries, one row per text line).  Readers only declare the scan;
Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CALLS_TABLE = "staff_calls"
SALES_TABLE = "staff_sales"
CSV_LINES_TABLE = "csv_lines"
# The same extracts as delivered over time, with several files each.
CALLS_DELIVERIES_TABLE = "calls_deliveries"
SALES_DELIVERIES_TABLE = "sales_deliveries"

# Columns of the typed extracts, in table order.
CALLS_COLUMNS = ("id", "area", "calls_made", "calls_successful", "source_file", "extracted_at")
SALES_COLUMNS = ("id", "name", "address", "sales_amount", "source_file", "extracted_at")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching the table whether it is one file or a folder of files.

    Streaming file sources need a folder or a pattern; a pattern on the last
    character matches the single file as well.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CALLS_TABLE)


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALES_TABLE)


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_LINES_TABLE)
