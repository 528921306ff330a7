"""Run configuration: season, signing month and name similarity threshold."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Arguments shared by the jobs.

    Attributes:
        season: The season whose statistics are used for contract valuation.
        year: The year of the signing month.
        month: The signing month, 1 to 12.
        threshold: The minimum name similarity score for a match, 0 to 100.
        season_type: Optional season type filter, ``REG`` or ``POST``. Defaults to the full season.
    """

    season: int = 2025
    year: int = 2026
    month: int = 3
    threshold: int = 85
    season_type: str | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {self.month}")
        if not 0 <= self.threshold <= 100:
            raise ValueError(f"threshold must be from 0 to 100, not {self.threshold}")

    @property
    def signing_month(self) -> date:
        """The first day of the signing month."""
        return date(self.year, self.month, 1)


DEFAULTS = Settings()
