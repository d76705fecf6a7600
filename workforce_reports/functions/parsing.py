"""Strict parsing of text fields from delivered CSV files.

Spark's own casts are lenient: ``cast(' 7' as int)`` trims to 7 and a
double accepts ``1e3``.  Deliveries must be read strictly, so a field is
checked against a pattern first and only then cast; anything else becomes
null, which the contracts report as a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A plain decimal number: optional minus sign, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Special values accepted for floating-point fields.
NAN_TEXT = "NaN"
INFINITY_TEXT = "Infinity"


def parse_integer_text(c: Column, dtype: str = "bigint") -> Column:
    """Parse text as an integer of ``dtype``; null when malformed or out of range."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(dtype))


def parse_decimal_text(c: Column) -> Column:
    """Parse text as a double: a decimal number, ``NaN`` or ``Infinity``; else null."""
    return (
        F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
        .when(c == F.lit(NAN_TEXT), F.lit(float("nan")))
        .when(c == F.lit(INFINITY_TEXT), F.lit(float("inf")))
    )
