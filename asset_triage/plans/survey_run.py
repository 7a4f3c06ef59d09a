"""Match and score one survey against one registry."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from asset_triage.errors import InputError
from asset_triage.operators.cleaning import require_measured_fields
from asset_triage.operators.matching import Matcher
from asset_triage.operators.scoring import (
    COUNTERS,
    aggregate_asset_stats,
    rank_assets,
    score_assets,
)
from asset_triage.operators.summaries import (
    MATCH_PROFILE,
    merge_profiles,
    with_profile_percents,
)
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import summarize
from asset_triage.settings import DEFAULT_SETTINGS, Settings


class SurveyRun:
    """The stages of the ranking pipeline. Each is built lazily, so a job computes only the stages it uses.

    Args:
        matcher: An optional prebuilt index of the registry for the run's tolerance.
    """

    def __init__(
        self,
        raw_readings: DataFrame,
        registry: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        matcher: Matcher | None = None,
    ):
        self.raw = require_measured_fields(raw_readings)
        self.registry = registry
        self.settings = settings
        self._matcher = matcher

    @cached_property
    def matcher(self) -> Matcher:
        """The registry, indexed for the run's tolerance."""
        return self._matcher or Matcher(self.registry, self.settings.max_distance_ft)

    @cached_property
    def matches(self) -> DataFrame:
        """The cleaned readings that have a light in range."""
        return self.matcher.matches(self.raw)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every raw row, whether rejected, unmatched or matched."""
        return self.matcher.outcomes(self.raw)

    @cached_property
    def stats(self) -> DataFrame:
        """The counters of each matched light."""
        return aggregate_asset_stats(self.matches)

    @cached_property
    def scored(self) -> DataFrame:
        """Each matched light with its metrics, flag and tier."""
        return score_assets(self.registry, self.stats, self.settings)

    @cached_property
    def ranked(self) -> DataFrame:
        """`scored` with `rank_overall`, checkpointed in rank order."""
        return rank_assets(self.scored)

    def profile_and_scores(self) -> tuple[DataFrame, DataFrame]:
        """Compute the one-row profile of all readings and `scored` in a single pass over the readings."""
        # Rejected and unmatched rows are grouped under a null `asset_index`.
        aggregates = checkpoint(
            summarize(self.outcomes, ["asset_index"], **(COUNTERS | MATCH_PROFILE))
        )
        stats = aggregates.filter("asset_index IS NOT NULL").select(
            "asset_index", *COUNTERS
        )
        return with_profile_percents(merge_profiles(aggregates)), score_assets(
            self.registry, stats, self.settings
        )


def require_matches(ranked: DataFrame, settings: Settings) -> DataFrame:
    """Return the ranking, or fail if it is empty, which indicates incorrect inputs rather than healthy lights."""
    if ranked.isEmpty():
        raise InputError(
            f"No reading lies within {settings.max_distance_ft:g} ft of any light"
        )
    return ranked
