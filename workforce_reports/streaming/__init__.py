"""Structured Streaming jobs over extract files as they arrive."""

from workforce_reports.streaming.jobs import (
    CALLS_SCHEMA,
    SALES_SCHEMA,
    breakdown_from_employee_state,
    read_extract_stream,
    run_department_breakdown,
    run_latest_calls,
    run_rejected_rows,
    run_validation_summary,
)
from workforce_reports.streaming.performers import run_top_performers

__all__ = [
    "CALLS_SCHEMA",
    "SALES_SCHEMA",
    "breakdown_from_employee_state",
    "read_extract_stream",
    "run_department_breakdown",
    "run_latest_calls",
    "run_rejected_rows",
    "run_top_performers",
    "run_validation_summary",
]
