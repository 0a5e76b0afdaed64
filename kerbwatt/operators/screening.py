"""Row-level data quality rules that quarantine invalid rows along with the failure reason."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.joins import duplicate_rows, unique_rows
from kerbwatt.runtime import materialize

QUARANTINED = "quarantined"
REPORTED = "reported"
FINDINGS_SCHEMA = "action string, reason string, record string"
_MAX_EXAMPLES = 5

Step = Callable[[DataFrame], DataFrame]


class DataQualityError(ValueError):
    """Raised when data violates a quality rule in strict mode."""


class AuditResult(NamedTuple):
    """A job's valid ``rows`` and its ``findings``, which are ``None`` if it has no rules.

    Each finding holds the ``action`` taken, the ``reason``, and the offending ``record`` as JSON.
    """

    rows: DataFrame
    findings: DataFrame | None

    def raise_if_quarantined(self, context: str) -> None:
        """Raise if any row is quarantined, with a count and an example for each reason."""
        if self.findings is not None:
            errors = describe_findings(
                self.findings.filter(F.col("action") == QUARANTINED)
            )
            if errors:
                raise DataQualityError(f"{context}: " + "; ".join(errors))


class _Check(NamedTuple):
    action: str
    reason: str | Column
    offenders: Step

    def findings(self, df: DataFrame) -> DataFrame:
        record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        columns = (F.lit(self.action), F.lit(self.reason), record)
        return self.offenders(df).select(*columns).toDF("action", "reason", "record")


class _BranchPoint:
    """Marks an intermediate DataFrame that is reused by both the result and later checks."""


@dataclass(frozen=True)
class ValidationPipeline:
    """An ordered sequence of transformations and quality rules applied to a ``source`` table.

    Accessing only the valid :attr:`rows` does not compute the findings.
    """

    source: DataFrame
    steps: tuple[Step | _Check | _BranchPoint, ...] = ()

    def _then(self, step: Step | _Check | _BranchPoint) -> ValidationPipeline:
        return ValidationPipeline(self.source, (*self.steps, step))

    def transform(
        self, step: Callable[..., DataFrame], *args: object
    ) -> ValidationPipeline:
        """Apply ``step(df, *args)``."""
        return self._then(lambda df: step(df, *args))

    def shared(self) -> ValidationPipeline:
        """Materialize at this point during an audit to avoid recomputation for each rule."""
        return self._then(_BranchPoint())

    def require(self, rules: Mapping[str, Column]) -> ValidationPipeline:
        """Keep rows that pass all rules; quarantine the rest with the first failed rule's reason.

        ``rules`` maps each failure reason to its passing condition. A null result is a failure.
        """
        is_valid = reduce(operator.and_, rules.values())
        reason = F.coalesce(
            *(F.when(rule, None).otherwise(message) for message, rule in rules.items())
        )
        pipeline = self.quarantine(
            reason, lambda df: df.filter(~is_valid.eqNullSafe(True))
        )
        return pipeline.transform(lambda df: df.filter(is_valid))

    def require_unique(self, keys: Sequence[str], reason: str) -> ValidationPipeline:
        """Quarantine all rows with a duplicate key, including the first occurrence."""
        pipeline = self.quarantine(reason, lambda df: duplicate_rows(df, keys))
        return pipeline.transform(unique_rows, keys)

    def quarantine(
        self, reason: str | Column, find_violations: Step
    ) -> ValidationPipeline:
        """Record ``find_violations(df)`` as quarantined; the job must filter them out itself."""
        return self._then(_Check(QUARANTINED, reason, find_violations))

    def report(self, reason: str | Column, find_violations: Step) -> ValidationPipeline:
        """Record ``find_violations(df)`` as warnings, which never fail a strict run."""
        return self._then(_Check(REPORTED, reason, find_violations))

    @cached_property
    def rows(self) -> DataFrame:
        """The rows that pass all rules, as a lazy plan."""
        df = self.source
        for step in self.steps:
            if not isinstance(step, _Check | _BranchPoint):
                df = step(df)
        return df

    def audit(self) -> AuditResult:
        """Return the rows that pass all rules, together with the findings."""
        df, findings = self.source, []
        for step in self.steps:
            if isinstance(step, _Check):
                findings.append(step.findings(df))
            elif isinstance(step, _BranchPoint):
                df = materialize(df)
            else:
                df = step(df)
        return AuditResult(df, union_by_name(findings) if findings else None)


def describe_findings(findings_df: DataFrame) -> list[str]:
    """Return one summary line per reason. Reasons are a few fixed strings, so collecting is safe."""
    summary_df = findings_df.groupBy("action", "reason").agg(
        F.count(F.lit(1)), F.min("record")
    )
    return [
        f"{count} {action} ({reason}), such as {example:.300}"
        for action, reason, count, example in sorted(summary_df.collect())
    ]


def raise_if_any(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with a few example rows if there are any violations."""
    examples = violations_df.take(_MAX_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )
