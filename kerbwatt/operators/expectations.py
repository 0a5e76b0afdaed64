"""Row-level data quality expectations, with failures counted while the table is written."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatt.operators.screening import DataQualityError

log = logging.getLogger(__name__)


class Expectations:
    """Named SQL predicates. A row fails if a predicate is false or null, but is still written."""

    def __init__(self, **rules: str) -> None:
        self.rules = rules

    def measures(self) -> dict[str, Column]:
        """Return an aggregate expression per rule that counts its failing rows."""
        return {
            name: F.expr(f"count_if(({sql}) IS NOT TRUE)")
            for name, sql in self.rules.items()
        }

    def enforce(
        self, table: str, metrics: Mapping[str, int], tolerances: Mapping[str, float]
    ) -> None:
        """Log the rule failures in ``metrics``; raise if a failure rate exceeds its tolerance."""
        for name in filter(metrics.get, self.rules):
            message = f"{table}: {metrics[name]} of {metrics['rows']} rows fail {name}"
            if metrics[name] / metrics["rows"] > tolerances.get(name, 1):
                raise DataQualityError(
                    f"{message}, and {tolerances[name]:.1%} are tolerated"
                )
            log.warning("%s", message)
