"""Per-light counters, maintained incrementally as survey deliveries are merged or withdrawn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from asset_triage.errors import InputError
from asset_triage.functions.sql import is_in_dates
from asset_triage.operators.matching import Matcher
from asset_triage.operators.registry import POSITION_COLUMNS, with_asset_key
from asset_triage.operators.scoring import aggregate_asset_stats, merge_stats
from asset_triage.operators.spatial.neighbours import to_points, count_in_range
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.sinks.editions import (
    Draft,
    Snapshot,
    load_current_snapshot,
    begin_snapshot,
)
from asset_triage.sinks.spans import DataSkippingKey

_TOTALS_TABLE = "counters"
_PER_DELIVERY_TABLE = "delivery_counters"
_WITHDRAWN_TABLE = "withdrawn_counters"
_BEFORE_RESCORING_TABLE = "counters_before_rescoring"
_LIGHTS_TABLE = "lights"
_DELIVERY_ASSET_KEY = ("delivered_on", "asset_index")


def require_compatible_matcher(snapshot: Snapshot, matcher: Matcher) -> None:
    """Fail if the stored aggregates were computed with a different registry or tolerance."""
    stored_basis = snapshot.facts.get("basis", matcher.basis)
    if stored_basis != matcher.basis:
        raise InputError(
            f"{snapshot.root.path()} was made with another registry or tolerance ({stored_basis}; now {matcher.basis})"
        )


class CounterTable:
    """The counters of all merged deliveries, stored in `folder`.

    A delivery is all rows with the same `delivered_on`. Counters and the list of merged deliveries are
    published atomically, so an interrupted job neither loses nor double-counts a reading. Per-delivery
    aggregates are also stored, so a delivery can be withdrawn without rescanning the readings.
    """

    def __init__(self, folder: str, matcher: Matcher):
        self._spark = matcher.registry.sparkSession
        self._folder = folder
        self._matcher = matcher

    def counters(self) -> DataFrame:
        """Return the index, source, id and five counters of each matched light from the current snapshot."""
        return load_current_snapshot(self._spark, self._folder).read(_TOTALS_TABLE)

    def exists(self) -> bool:
        """Return whether any counters have been published."""
        return _TOTALS_TABLE in load_current_snapshot(self._spark, self._folder).tables

    def before_rescoring(self) -> DataFrame:
        """Return the counters from before the last `rescore` that changed them, or else the current counters."""
        snapshot = load_current_snapshot(self._spark, self._folder)
        return snapshot.read(
            _BEFORE_RESCORING_TABLE
            if _BEFORE_RESCORING_TABLE in snapshot.tables
            else _TOTALS_TABLE
        )

    def withdrawn(self, delivery_date: date) -> DataFrame:
        """Return the counters per `asset_index` removed by a delivery's last withdrawal; empty if never withdrawn."""
        snapshot = load_current_snapshot(self._spark, self._folder)
        if _WITHDRAWN_TABLE not in snapshot.tables:
            return snapshot.read(_PER_DELIVERY_TABLE).limit(0)
        return snapshot.read(_WITHDRAWN_TABLE, [_to_epoch_day(delivery_date)])

    def deliveries(self) -> set[date]:
        """Return the dates of the merged deliveries."""
        return _get_merged_deliveries(load_current_snapshot(self._spark, self._folder))

    def merge(self, batch: DataFrame) -> set[date]:
        """Merge the new deliveries in `batch`, each of which must be complete, and return their dates."""
        pending = self._draft()
        new_dates = _collect_delivery_dates(batch) - _get_merged_deliveries(pending)
        if new_dates or _TOTALS_TABLE not in pending.tables:
            new_stats = pending.append(
                _PER_DELIVERY_TABLE, self._count(batch, new_dates)
            )
            self._publish(
                pending,
                pending.with_stored(_TOTALS_TABLE, new_stats.drop("delivered_on")),
                _get_merged_deliveries(pending) | new_dates,
            )
        return new_dates

    def withdraw(self, delivery_date: date) -> bool:
        """Remove a delivery from the counters, and return whether it had been merged.

        The remaining deliveries are re-aggregated. Subtracting would leave rounding errors behind,
        and could not undo an infinite reading.
        """
        pending = self._draft()
        if delivery_date not in _get_merged_deliveries(pending):
            return False
        stats = pending.read(_PER_DELIVERY_TABLE)
        delivery_filter = is_in_dates("delivered_on", [delivery_date])
        withdrawn_stats = stats.filter(delivery_filter)
        pending.replace(
            _WITHDRAWN_TABLE,
            withdrawn_stats,
            by=DataSkippingKey(
                "unix_date(delivered_on)",
                {_to_epoch_day(delivery_date): withdrawn_stats.count()},
            ),
        )
        self._publish(
            pending,
            pending.replace(
                _PER_DELIVERY_TABLE, stats.filter(f"NOT {delivery_filter}")
            ),
            _get_merged_deliveries(pending) - {delivery_date},
        )
        return True

    def rescore(self, raw_readings: DataFrame) -> bool:
        """Follow a change of registry or tolerance, and return whether there was one.

        If only the registry changed, only the readings around its changes are matched anew.

        Args:
            raw: Survey rows that include every merged delivery.
        """
        pending = begin_snapshot(self._spark, self._folder)
        if pending.facts.get("basis", self._matcher.basis) == self._matcher.basis:
            return False
        if missing_dates := _get_merged_deliveries(pending) - _collect_delivery_dates(
            raw_readings
        ):
            raise InputError(
                f"Rescoring needs the deliveries of {', '.join(map(str, sorted(missing_dates)))}"
            )
        same_tolerance = (
            pending.facts["max_distance_ft"] == self._matcher.max_distance_ft
        )
        stats = (
            self._count_around_changes(raw_readings, pending)
            if same_tolerance
            else self._count(raw_readings, _get_merged_deliveries(pending))
        )
        pending.tables[_BEFORE_RESCORING_TABLE] = pending.tables[_TOTALS_TABLE]
        self._publish(
            pending,
            pending.replace(_PER_DELIVERY_TABLE, stats),
            _get_merged_deliveries(pending),
        )
        return True

    def _count_around_changes(
        self, raw_readings: DataFrame, pending: Draft
    ) -> DataFrame:
        """Recompute the per-delivery aggregates of lights that a registry change can affect, and reuse the rest.

        A reading is reassigned only if it is in range of a position where a light was added or removed.
        So only lights within twice the range of such a position can gain or lose a reading.
        """
        previous_lights = pending.read(_LIGHTS_TABLE)
        current_lights = self._lights()
        changed_points = checkpoint(
            to_points(
                previous_lights.subtract(current_lights).union(
                    current_lights.subtract(previous_lights)
                )
            )
        )
        # Add a one-foot margin so that rounding cannot exclude a light on the boundary.
        affected_lights = checkpoint(
            count_in_range(
                current_lights, changed_points, 2 * self._matcher.max_distance_ft + 1
            )
        )
        nearby_readings = self._matcher.rows_near(
            raw_readings, current_lights.join(affected_lights, "asset_index", "semi")
        )
        recomputed_stats = self._count(
            nearby_readings, _get_merged_deliveries(pending)
        ).join(affected_lights, "asset_index", "semi")
        unaffected_lights = current_lights.join(affected_lights, "asset_index", "anti")
        return recomputed_stats.unionByName(
            pending.read(_PER_DELIVERY_TABLE).join(
                unaffected_lights, "asset_index", "semi"
            )
        )

    def _lights(self) -> DataFrame:
        return self._matcher.registry.select("asset_index", *POSITION_COLUMNS)

    def _draft(self) -> Draft:
        pending = begin_snapshot(self._spark, self._folder)
        require_compatible_matcher(pending, self._matcher)
        return pending

    def _count(self, raw_readings: DataFrame, delivery_dates: set[date]) -> DataFrame:
        matches = self._matcher.matches(
            raw_readings.filter(is_in_dates("delivered_on", sorted(delivery_dates)))
        )
        return aggregate_asset_stats(matches, _DELIVERY_ASSET_KEY)

    def _publish(
        self, pending: Draft, stats: DataFrame, delivery_dates: set[date]
    ) -> None:
        pending.replace(
            _TOTALS_TABLE, with_asset_key(merge_stats(stats), self._matcher.registry)
        )
        if pending.facts.get("basis") != self._matcher.basis:
            pending.replace(_LIGHTS_TABLE, self._lights())
        pending.publish(
            basis=self._matcher.basis,
            max_distance_ft=self._matcher.max_distance_ft,
            deliveries=sorted(map(date.isoformat, delivery_dates)),
        )


def _get_merged_deliveries(snapshot: Snapshot) -> set[date]:
    return set(map(date.fromisoformat, snapshot.facts.get("deliveries", [])))


def _to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def _collect_delivery_dates(raw_readings: DataFrame) -> set[date]:
    """Collect the distinct delivery dates. At most one row per calendar day reaches the driver."""
    return {
        row.delivered_on
        for row in raw_readings.select("delivered_on").distinct().collect()
    }
