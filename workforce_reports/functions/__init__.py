"""Column expressions shared by validation and the reports."""

from workforce_reports.functions.expressions import (
    DEFAULT_ACRONYMS,
    POSTCODE_PATTERN,
    exact_sum,
    extract_postcode,
    has_postcode,
    normalize_label,
    percent,
    round_money,
    round_rate,
)
from workforce_reports.functions.parsing import parse_decimal_text, parse_integer_text

__all__ = [
    "DEFAULT_ACRONYMS",
    "POSTCODE_PATTERN",
    "exact_sum",
    "extract_postcode",
    "has_postcode",
    "normalize_label",
    "parse_decimal_text",
    "parse_integer_text",
    "percent",
    "round_money",
    "round_rate",
]
