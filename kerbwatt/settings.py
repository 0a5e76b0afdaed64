"""Run configuration: years, manual corrections, score weights and economic assumptions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any, NamedTuple


class SectionPatch(NamedTuple):
    """A manual zone assignment for a census section, used only if no outline sheet lists it."""

    distrito_id: str
    distrito_nombre: str
    codigo_barrio: str
    nombre_barrio: str
    seccion: int


# Maps outdated zone names in the charging-site list to catalogue names. Both sides use basic
# normalization.
ZONE_NAME_CORRECTIONS = {
    "VESGO": "ALMAREN",
    "TEJARINES": "LOS TEJARINES",
    "VALDORNA, CASCO": "VALDORNA - CASCO",
}

# Sections that have demographic data but are missing from the published outline.
SECTION_PATCHES = (
    SectionPatch("10", "LUBRANA", "10.6", "Vientoalto", 220),
    SectionPatch("16", "HONDARZA", "16.6", "Fuentelmar", 137),
)


@dataclass(frozen=True)
class Economics:
    """Payback model assumptions for one public AC charger. Monetary values are in euros."""

    charger_kw: float = 11.0
    kw_per_vehicle: float = 1.3
    coverage: float = 0.5
    install_cost: float = 10_000.0
    yearly_cost: float = 800.0
    session_kwh: float = 14.8
    price_per_kwh: float = 0.45
    cost_per_kwh: float = 0.15

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not math.isfinite(value) or value < 0:
                raise ValueError(
                    f"{name} must be a finite number of at least 0, not {value!r}"
                )
        if self.charger_kw == 0:
            raise ValueError("charger_kw must be above 0")


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        run_date: Load date added to rows. Jobs never read the clock, so reruns are deterministic.
        first_year: First year of the calendar and of the history used for the forecast.
        year: The scoring year.
        horizon_year: Last forecast year, used to size charger capacity.
        strict: Fail before writing if any input row would be quarantined.
        tolerances: Maximum fraction of a table's rows that may fail, by expectation name. A load
            that exceeds a tolerance is not published; unlisted expectations only warn.
        max_loss: Maximum fractional drop in the row count of a raw, silver or fact table relative
            to the current release. A load that exceeds it is not published.
        weights: Score weight by criterion name; unlisted criteria default to 1.
        income_header: SQL-safe header of the demographic column with mean household income.
    """

    run_date: date = date(2026, 4, 15)
    first_year: int = 2022
    year: int = 2025
    horizon_year: int = 2028
    strict: bool = False
    tolerances: Mapping[str, float] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)
    income_header: str = "media"
    economics: Economics = Economics()
    zone_name_corrections: Mapping[str, str] = field(
        default_factory=ZONE_NAME_CORRECTIONS.copy
    )
    section_patches: tuple[SectionPatch, ...] = SECTION_PATCHES
    max_loss: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.max_loss <= 1:
            raise ValueError(
                f"max_loss must be a share from 0 to 1, not {self.max_loss!r}"
            )
        if not self.first_year <= self.year < self.horizon_year:
            raise ValueError("years must satisfy first_year <= year < horizon_year")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Create settings from a mapping, such as a parsed TOML file."""
        patches = config.get("section_patches", SECTION_PATCHES)
        nested_settings = {
            "economics": Economics(**config.get("economics", {})),
            "section_patches": tuple(SectionPatch(*patch) for patch in patches),
        }
        return cls(**{**config, **nested_settings})

    @property
    def age_year(self) -> int:
        """Reference year for calculating vehicle ages."""
        return self.year + 1

    @property
    def air_years(self) -> tuple[int, int]:
        """Years of air readings to load: the scoring year and the following, in-progress year."""
        return self.year, self.year + 1

    @property
    def calendar_span(self) -> tuple[date, date]:
        """First and last month of the calendar dimension."""
        return date(self.first_year, 1, 1), date(self.year + 2, 1, 1)


DEFAULTS = Settings()
