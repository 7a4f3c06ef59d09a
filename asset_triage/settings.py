"""Thresholds and other configuration for a run."""

from __future__ import annotations

from dataclasses import dataclass

from asset_triage.errors import InputError


@dataclass(frozen=True)
class UpstreamProfile:
    """Baseline survey statistics reported by the upstream cleaning step.

    Reports list these values next to the observed ones. They are never used to recompute readings.
    """

    total_rows: int = 2455221
    zero_readings_pct: float = 23.12
    cutoff_lux: float = 0.5567
    cap_lux: float = 24.7667
    non_zero_underperforming_pct: float = 20.33
    low_performance_pct: float = 38.75


@dataclass(frozen=True)
class Settings:
    """Settings for matching readings and rating lights. All thresholds are inclusive.

    Attributes:
        max_distance_ft: A reading farther than this from every light stays unmatched.
        min_observations: A light with fewer matches is neither flagged nor rated.
        flag_threshold: Minimum fraction of low readings for a light to be flagged and rated High.
        critical_share: Minimum fraction of low readings for a Critical rating.
        moderate_share: Minimum fraction of low readings for a Moderate rating.
        top_k: Number of worst-performing lights to list.
        reference_map: Path to a printed map associated with the run. It is never opened; the
            risk summary only records whether one was given.
        upstream: The expected profile of the survey.
    """

    max_distance_ft: float = 100.0
    min_observations: int = 20
    flag_threshold: float = 0.30
    critical_share: float = 0.50
    moderate_share: float = 0.15
    top_k: int = 20
    reference_map: str = ""
    upstream: UpstreamProfile = UpstreamProfile()

    def __post_init__(self) -> None:
        for name in ("max_distance_ft", "min_observations", "flag_threshold", "top_k"):
            if not getattr(self, name) >= 0:
                raise InputError(f"{name} must be 0 or more, not {getattr(self, name)}")


DEFAULT_SETTINGS = Settings()
