"""Frozen option sets shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

DEFAULT_AS_OF = dt.date(2025, 9, 15)


@dataclass(frozen=True)
class CapOptions:
    """Options of the bid-cap computation; each purchase request may override them."""

    quantile: float = 0.85
    disp_bin: int = 500
    mile_bin: int = 5000
    year_tol: int = 2
    disp_tol: int = 1000
    mile_tol: int = 10000
    clip_lower: float | None = 0.01
    clip_upper: float | None = 0.99
    exclude_year: int | None = 2025
    exclude_month: int | None = 8

    @property
    def trim(self) -> bool:
        """Cells are trimmed only when both clip bounds are set."""
        return self.clip_lower is not None and self.clip_upper is not None

    @classmethod
    def names(cls) -> list[str]:
        return [f.name for f in fields(cls)]


# Options that a request may set to null, which switches their filter off.
NULLABLE_OPTIONS = ("clip_lower", "clip_upper", "exclude_year", "exclude_month")

# Option names a purchase request may set, with their Spark SQL types.
CAP_OPTION_TYPES = {
    "quantile": "double",
    "disp_bin": "int",
    "mile_bin": "int",
    "year_tol": "int",
    "disp_tol": "int",
    "mile_tol": "int",
    "clip_lower": "double",
    "clip_upper": "double",
    "exclude_year": "int",
    "exclude_month": "int",
}
