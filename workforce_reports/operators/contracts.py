"""Declarative row contracts.

A contract lists fields with an output type, a required flag, numeric
bounds and an optional normaliser, plus any cross-field checks.  One
declaration yields both the rules that decide validity and the conformed
output columns, so validation is a single projection and filter that Spark
can push into the scan and compile with whole-stage code generation.

Rule names follow one pattern so quarantined rows can be counted by cause:

- ``<field>_missing``: a required value is null.
- ``<field>_wrong_type``: a value is present but does not convert to the
  field's type (only when the input column has another type).
- ``<field>_out_of_range``: a value is present but breaks a bound
  (NaN and infinities break the bound of a ``finite`` field).
- a check's own name for a cross-field check.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_reports.functions.expressions import normalize_label

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)

_SIMPLE_TYPES: dict[str, T.DataType] = {
    "tinyint": T.ByteType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def type_from_name(name: str) -> T.DataType:
    """Spark type for a SQL type name such as ``bigint`` or ``decimal(18,2)``."""
    key = name.strip().lower()
    if key in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[key]
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", key)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported field type: {name}")


def _is_widening(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` converts to ``target`` exactly."""
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    if isinstance(source, _INTEGRAL) and isinstance(target, _INTEGRAL):
        return order.index(type(source)) <= order.index(type(target))
    if isinstance(target, T.DoubleType):
        return isinstance(source, (T.FloatType, T.ByteType, T.ShortType, T.IntegerType))
    return False


@dataclass(frozen=True)
class Field:
    """One column of a contract.

    ``dtype`` is the Spark SQL type of the validated column.  Bounds apply to
    numeric fields: ``minimum``/``maximum`` are inclusive unless the matching
    ``exclusive_*`` flag is set.  ``finite`` rejects NaN and infinities.
    ``normalize`` cleans the raw column first; type, presence and bounds are
    checked on the cleaned value, which also goes into the valid rows.
    """

    name: str
    dtype: str
    required: bool = True
    minimum: float | None = None
    exclusive_minimum: bool = False
    maximum: float | None = None
    exclusive_maximum: bool = False
    finite: bool = False
    normalize: Callable[[Column], Column] | None = None

    @property
    def spark_type(self) -> T.DataType:
        return type_from_name(self.dtype)

    @property
    def cleaned(self) -> Column:
        return self.normalize(F.col(self.name)) if self.normalize else F.col(self.name)


@dataclass(frozen=True)
class Check:
    """A cross-field rule.  ``holds`` returns true for a good row; a null counts as broken."""

    name: str
    holds: Callable[[], Column]


@dataclass(frozen=True)
class Contract:
    """A named set of fields and checks."""

    name: str
    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        """Schema of the validated rows."""
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    def with_checks(self, *checks: Check) -> Contract:
        return Contract(self.name, self.fields, self.checks + tuple(checks))

    def replace_field(self, new: Field) -> Contract:
        return Contract(
            self.name,
            tuple(new if f.name == new.name else f for f in self.fields),
            self.checks,
        )


# Normalisers a contract written as data can name.
NORMALIZERS: dict[str, Callable[[Column], Column]] = {
    "department": normalize_label,
    "trim": F.trim,
    "lower": F.lower,
    "upper": F.upper,
}


def contract_from_spec(spec: dict) -> Contract:
    """Build a contract from plain data, for contracts kept in configuration.

    ``spec`` has ``name``, ``fields`` (each with ``name`` and ``type`` and
    optionally ``required``, ``minimum``, ``exclusive_minimum``, ``maximum``,
    ``exclusive_maximum``, ``finite`` and ``normalize``, one of
    ``NORMALIZERS``) and optional ``checks``: ``{"name": ..., "sql": ...}``
    where ``sql`` is a Spark SQL predicate that holds for a good row.
    """
    fields = []
    for f in spec["fields"]:
        normalize = f.get("normalize")
        if normalize is not None and normalize not in NORMALIZERS:
            raise ValueError(f"unknown normaliser {normalize!r} for field {f['name']!r}")
        fields.append(
            Field(
                f["name"],
                f["type"],
                required=f.get("required", True),
                minimum=f.get("minimum"),
                exclusive_minimum=f.get("exclusive_minimum", False),
                maximum=f.get("maximum"),
                exclusive_maximum=f.get("exclusive_maximum", False),
                finite=f.get("finite", False),
                normalize=NORMALIZERS[normalize] if normalize else None,
            )
        )
    checks = tuple(Check(c["name"], (lambda sql=c["sql"]: F.expr(sql))) for c in spec.get("checks", ()))
    return Contract(spec["name"], tuple(fields), checks)


@dataclass(frozen=True)
class Rule:
    """A named rule over the raw input row.

    ``violated`` is never null and names the rule in a rejected row's errors.
    ``holds`` is the same rule as a plain predicate for filtering valid rows:
    it may be null only when an earlier rule of the conjunction already
    fails, and it keeps simple comparisons visible to the Parquet scan.
    """

    name: str
    violated: Column
    holds: Column


def source_types(df: DataFrame, contract: Contract) -> dict[str, T.DataType]:
    """Types of the cleaned columns, fetched once (each schema lookup analyses the plan)."""
    known = set(df.columns)
    cleaned = df.select(*[f.cleaned.alias(f.name) for f in contract.fields if f.name in known])
    return {field.name: field.dataType for field in cleaned.schema.fields}


def _typed_value(types: dict[str, T.DataType], f: Field) -> tuple[Column, Column | None]:
    """The field's value in its contract type, and a wrong-type predicate if conversion is needed."""
    source_type = types[f.name]
    target = f.spark_type
    raw = f.cleaned
    if source_type == target:
        return raw, None
    if _is_widening(source_type, target):
        return raw.cast(target), None
    if isinstance(source_type, T.StringType) and not isinstance(target, T.StringType):
        typed = raw.try_cast(target)
        bad = raw.isNotNull() & typed.isNull()
        if isinstance(target, _INTEGRAL):
            # A cast truncates "5.5"; text that is a fraction is not an integer.
            bad = bad | (raw.isNotNull() & ~F.trim(raw).rlike(r"^[+-]?[0-9]+$"))
            typed = F.when(~bad, typed)
        return typed, bad
    if isinstance(source_type, _FRACTIONAL) and isinstance(target, _INTEGRAL):
        typed = raw.try_cast(target)
        finite = ~F.isnan(raw.cast("double")) & (F.abs(raw.cast("double")) != float("inf"))
        bad = raw.isNotNull() & (
            typed.isNull() | ~finite | (raw.cast("double") != F.floor(raw.cast("double")))
        )
        return F.when(~bad, typed), bad
    # Any other conversion: try_cast turns an impossible one into a wrong-type value.
    typed = raw.try_cast(target)
    return typed, raw.isNotNull() & typed.isNull()


def _range_violation(value: Column, f: Field) -> Column | None:
    parts: list[Column] = []
    is_fractional = isinstance(f.spark_type, _FRACTIONAL)
    if f.finite and is_fractional:
        parts.append(F.isnan(value) | (F.abs(value) == float("inf")))
    elif is_fractional and f.minimum is not None:
        # NaN compares greater than every number in Spark; a bound must still reject it.
        parts.append(F.isnan(value))
    if f.minimum is not None:
        parts.append(value <= f.minimum if f.exclusive_minimum else value < f.minimum)
    if f.maximum is not None:
        parts.append(value >= f.maximum if f.exclusive_maximum else value > f.maximum)
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def contract_rules(df: DataFrame, contract: Contract, types: dict[str, T.DataType] | None = None) -> list[Rule]:
    """The rules of ``contract`` over ``df``'s raw columns."""
    types = types if types is not None else source_types(df, contract)
    rules: list[Rule] = []
    for f in contract.fields:
        if f.name not in types:
            rules.append(Rule(f"{f.name}_missing", F.lit(f.required), F.lit(not f.required)))
            continue
        value, wrong_type = _typed_value(types, f)
        if f.required:
            rules.append(Rule(f"{f.name}_missing", f.cleaned.isNull(), f.cleaned.isNotNull()))
        if wrong_type is not None:
            wrong = F.coalesce(wrong_type, F.lit(False))
            rules.append(Rule(f"{f.name}_wrong_type", wrong, ~wrong))
        rng = _range_violation(value, f)
        if rng is not None:
            in_range = ~rng if f.required else (value.isNull() | ~rng)
            rules.append(
                Rule(f"{f.name}_out_of_range", value.isNotNull() & F.coalesce(rng, F.lit(False)), in_range)
            )
    for chk in contract.checks:
        ok = F.coalesce(chk.holds(), F.lit(False))
        rules.append(Rule(chk.name, ~ok, ok))
    return rules


def conformed_columns(
    df: DataFrame, contract: Contract, types: dict[str, T.DataType] | None = None
) -> list[Column]:
    """Output columns of a valid row: typed, normalised, in contract order."""
    types = types if types is not None else source_types(df, contract)
    cols = []
    for f in contract.fields:
        if f.name not in types:
            cols.append(F.lit(None).cast(f.spark_type).alias(f.name))
            continue
        value, _ = _typed_value(types, f)
        cols.append(value.cast(f.spark_type).alias(f.name))
    return cols


def rule_names(rules: Sequence[Rule]) -> list[str]:
    return [r.name for r in rules]


# The calls extract: a positive employee id, a department name that is
# normalised for grouping, and non-negative call counts widened to 64 bits.
CALLS_CONTRACT = Contract(
    "calls",
    (
        Field("id", "bigint", minimum=0, exclusive_minimum=True),
        Field("area", "string", normalize=normalize_label),
        Field("calls_made", "bigint", minimum=0),
        Field("calls_successful", "bigint", minimum=0),
    ),
)

# The sales extract: a positive employee id, name and address as delivered,
# and a finite non-negative sales amount in euros.
SALES_CONTRACT = Contract(
    "sales",
    (
        Field("id", "bigint", minimum=0, exclusive_minimum=True),
        Field("name", "string"),
        Field("address", "string"),
        Field("sales_amount", "double", minimum=0, finite=True),
    ),
)
