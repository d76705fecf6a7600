"""Scalar column expressions used across the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Department names that are acronyms and are written fully upper case.
DEFAULT_ACRONYMS: tuple[str, ...] = ("it", "hr")

# A Dutch postcode: four ASCII digits, one space, two ASCII capitals.  The
# match is unanchored and case-sensitive, so "12345 ABC" yields "2345 AB".
POSTCODE_PATTERN = r"([0-9]{4} [A-Z]{2})"

# Money totals are summed as decimals so that the rounded total does not
# depend on how rows are split across partitions, even at very large row
# counts where a double would lose the cents.
MONEY_SUM_TYPE = "decimal(38,10)"
# Amounts from here on hold no cents as doubles; they are summed apart, where no decimal can overflow.
LARGE_MONEY = 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: Column | str, acronyms: Iterable[str] = DEFAULT_ACRONYMS) -> Column:
    """Normalise a department name.

    A name whose lower-case form is one of ``acronyms`` becomes upper case;
    any other name gets an upper-case first character and lower case after
    it.  Nothing is trimmed, so ``"it "`` becomes ``"It "``.  Unlike
    ``initcap``, later words are not capitalised: ``"human RESOURCES"``
    becomes ``"Human resources"``.  Null stays null.
    """
    c = _col(c)
    lowered = F.lower(c)
    first = F.initcap(F.substring(c, 1, 1))
    rest = F.lower(c.substr(F.lit(2), F.length(c)))
    return F.when(lowered.isin(list(acronyms)), F.upper(c)).otherwise(F.concat(first, rest))


def extract_postcode(c: Column | str, pattern: str = POSTCODE_PATTERN) -> Column:
    """Leftmost postcode in an address, or the empty string when there is none."""
    return F.regexp_extract(_col(c), pattern, 1)


def has_postcode(c: Column | str, pattern: str = POSTCODE_PATTERN) -> Column:
    """True when the address contains a postcode."""
    return _col(c).rlike(pattern)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` as a double, null when the denominator is 0.

    The division comes first, then the multiplication, so 1 of 3 gives
    ``33.33333333333333``.  ``try_divide`` keeps a zero denominator from
    raising under ANSI mode.
    """
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.try_divide(num, F.when(den != 0, den)) * F.lit(100.0)


def round_rate(c: Column | str, scale: int = 2) -> Column:
    """Round a double half up to ``scale`` decimals, keeping it a double."""
    return F.round(_col(c), scale).cast("double")


def exact_sum(c: Column | str) -> Column:
    """Sum the money amounts below ``LARGE_MONEY`` as decimals; ``large_sum`` has the rest."""
    return F.sum(exact_part(c))


def exact_part(c: Column | str) -> Column:
    """The amount as a decimal, or 0 if it is one of the large ones."""
    return F.when(F.abs(_col(c)) < LARGE_MONEY, _col(c)).otherwise(_col(c) * 0).cast(MONEY_SUM_TYPE)


def large_part(c: Column | str) -> Column:
    """The amount if it is one of the large ones, or 0."""
    return F.when(F.abs(_col(c)) >= LARGE_MONEY, _col(c)).otherwise(0.0)


def large_sum(c: Column | str) -> Column:
    """Sum the money amounts from ``LARGE_MONEY`` on as doubles."""
    return F.sum(large_part(c))


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` for whole numbers, exactly rounded half up to 2 decimals; null for 0.

    The rounding happens in integers: a double would turn some exact halves
    into slightly less.
    """
    num, den = _col(numerator).cast("decimal(28,0)"), _col(denominator).cast("decimal(28,0)")
    return F.call_function("div", num * 20000 + den, F.when(den != 0, den * 2)).cast("double") / 100


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round a decimal total half up and return it as a double."""
    return F.round(_col(c), scale).cast("double")
