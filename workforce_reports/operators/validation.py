"""Validate a DataFrame against a contract.

``validate`` is lazy: it returns frames, not results.  The valid frame is a
plain filter on the conjunction of the rules followed by the conformed
projection, so simple predicates (``id > 0``, ``id IS NOT NULL``) reach the
Parquet scan as pushed filters.  The rejected frame keeps the row as
delivered, with every broken rule listed once in ascending order.  The
violation form of each rule is never null, so every input row is in exactly
one of the two frames.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from workforce_reports.operators.contracts import Contract, Rule, conformed_columns, contract_rules, source_types

log = logging.getLogger(__name__)

ERRORS = "errors"
OUTCOME, CLEAN, QUARANTINE = "outcome", "clean", "quarantine"


def error_array(rules: list[Rule]) -> Column:
    """Sorted names of the broken rules; an empty array for a valid row."""
    if not rules:
        return F.array().cast("array<string>")
    flagged = F.array(*[F.when(r.violated, F.lit(r.name)) for r in rules])
    return F.array_sort(F.array_compact(flagged))


def any_violation(rules: list[Rule]) -> Column:
    """True when the row breaks at least one rule; never null."""
    if not rules:
        return F.lit(False)
    out = rules[0].violated
    for r in rules[1:]:
        out = out | r.violated
    return out


def all_hold(rules: list[Rule]) -> Column:
    """The plain conjunction of the rules, used to filter valid rows."""
    if not rules:
        return F.lit(True)
    out = rules[0].holds
    for r in rules[1:]:
        out = out & r.holds
    return out


@dataclass(frozen=True)
class Validation:
    """The outcome of validating one input frame.

    ``valid``: conformed rows that pass every rule.
    ``rejected``: the input rows that break a rule, unchanged, plus ``errors``.
    ``checked``: every input row with ``errors`` (empty when valid).
    """

    contract: Contract
    source: DataFrame
    rules: tuple[Rule, ...]
    conformed: tuple[Column, ...]

    @property
    def valid(self) -> DataFrame:
        return self.source.where(all_hold(list(self.rules))).select(*self.conformed)

    def valid_with(self, *keep: str) -> DataFrame:
        """Valid rows with extra input columns (such as provenance) kept after the contract's."""
        return self.source.where(all_hold(list(self.rules))).select(*self.conformed, *[F.col(c) for c in keep])

    @property
    def checked(self) -> DataFrame:
        return self.source.withColumn(ERRORS, error_array(list(self.rules)))

    @property
    def rejected(self) -> DataFrame:
        return self.source.where(any_violation(list(self.rules))).withColumn(
            ERRORS, error_array(list(self.rules))
        )

    def counted_rejected(self, name: str) -> tuple[DataFrame, Observation]:
        """The rejected frame, counting every input row and every valid row on the way.

        The counts come with the action that consumes the frame (such as the
        quarantine write), so no separate pass over the input is needed:
        ``observation.get`` gives ``{"rows": ..., "valid": ...}`` afterwards.
        """
        rules = list(self.rules)
        observation = Observation(name)
        observed = self.source.observe(
            observation, F.count(F.lit(1)).alias("rows"), F.count_if(~any_violation(rules)).alias("valid")
        )
        return observed.where(any_violation(rules)).withColumn(ERRORS, error_array(rules)), observation

    def split(self, *keep: str) -> DataFrame:
        """Every input row once, so that a single write stores both the valid and the rejected rows.

        ``outcome`` is ``clean`` or ``quarantine``.  The column of that name holds the
        row, as in ``valid_with(*keep)`` or ``rejected``, and the other one is null.
        """
        rules = list(self.rules)
        bad = any_violation(rules)
        clean = F.struct(*self.conformed, *[F.col(c) for c in keep])
        quarantine = F.struct(*[self.source[f"`{c}`"] for c in self.source.columns], error_array(rules).alias(ERRORS))
        return self.source.select(
            F.when(bad, QUARANTINE).otherwise(CLEAN).alias(OUTCOME),
            F.when(~bad, clean).alias(CLEAN),
            F.when(bad, quarantine).alias(QUARANTINE),
        )

    def summary(self, dataset: str | Column) -> DataFrame:
        """One row: ``dataset``, ``rows``, ``valid``, ``rejected``."""
        label = F.lit(dataset) if isinstance(dataset, str) else dataset
        bad = any_violation(list(self.rules))
        return self.source.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~bad).alias("valid"),
        ).select(
            label.alias("dataset"),
            F.col("rows"),
            F.col("valid"),
            (F.col("rows") - F.col("valid")).alias("rejected"),
        )

    def rule_summary(self, dataset: str) -> DataFrame:
        """One row: ``dataset``, ``rows``, ``valid``, ``rejected`` and ``errors``,
        a map from each rule name to the number of rows breaking it."""
        rules = list(self.rules)
        bad = any_violation(rules)
        per_rule = [F.count_if(r.violated).alias(f"_rule_{i}") for i, r in enumerate(rules)]
        counts = self.source.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~bad).alias("valid"), *per_rule)
        entries = []
        for i, r in enumerate(rules):
            entries += [F.lit(r.name), F.col(f"_rule_{i}")]
        return counts.select(
            F.lit(dataset).alias("dataset"),
            "rows",
            "valid",
            (F.col("rows") - F.col("valid")).alias("rejected"),
            F.create_map(*entries).alias("errors"),
        )

    def summary_by(self, *keys: str) -> DataFrame:
        """Counts per group of input columns, e.g. per delivered file."""
        bad = any_violation(list(self.rules))
        return (
            self.source.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~bad).alias("valid"))
            .withColumn("rejected", F.col("rows") - F.col("valid"))
        )


def validate(df: DataFrame, contract: Contract) -> Validation:
    """Validate ``df`` against ``contract`` (lazily)."""
    types = source_types(df, contract)
    return Validation(
        contract, df, tuple(contract_rules(df, contract, types)), tuple(conformed_columns(df, contract, types))
    )


def warn_if_rejected(dataset: str, rejected: int, rows: int) -> None:
    """Log the per-dataset validation warning; validation carries on either way."""
    if rejected:
        log.warning("%s: %d of %d rows failed validation and were quarantined", dataset, rejected, rows)
    else:
        log.info("%s: all %d rows passed validation", dataset, rows)
