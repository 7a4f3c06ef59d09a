"""Publish multiple tables as one atomic snapshot, so readers see all of a run's output or none of it.

A run writes to a new subfolder, then commits a small manifest that lists its tables:

    <folder>/_editions/00000002.json
    <folder>/edition-00000002-5f3a9c1e07b4/<table>/...

The highest-numbered manifest is the current snapshot. An interrupted run commits no manifest and so has
no effect. Published files are never overwritten or deleted. Only one job may write to a folder at a time.

See `spans` for range-partitioned tables, and `fixed_paths` for exposing outputs to external tools.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from asset_triage.sinks import fixed_paths
from asset_triage.sinks.files import Folder, StagingFolder
from asset_triage.sinks.spans import DataSkippingKey, TablePart, RangePartitionedTable


@dataclass
class Snapshot:
    """The tables and metadata as of one run.

    Attributes:
        number: The snapshot version within its folder, starting at 1; 0 if nothing is published yet.
        subfolder: The subfolder that the run wrote to.
        tables: Each Parquet table's schema, key and parts.
        facts: Arbitrary JSON-serializable job metadata.
        promised: The target state of the fixed paths.
    """

    root: Folder
    number: int = 0
    subfolder: str = ""
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    promised: fixed_paths.MovePlan = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The full path of `subfolder`."""
        return self.root.path(self.subfolder)

    def read(self, name: str, keys: Collection[int] | None = None) -> DataFrame:
        """Read a table as of this snapshot, optionally filtered to `keys`. It stays readable after later snapshots."""
        return self._table(name).read(keys)

    def draft(self) -> Draft:
        """Begin the next snapshot."""
        return Draft(self)

    def locate(self, name: str) -> str:
        """Return the current location of one of this snapshot's outputs: its fixed path or its subfolder."""
        owner = self.promised.get(name, self.subfolder)
        return self.root.path(
            name
            if fixed_paths.get_owner(self.root, name) == owner
            else f"{owner}/{name}"
        )

    def settle(self) -> Snapshot:
        """Apply this snapshot's pending fixed-path moves, unless a later snapshot has been published."""
        fixed_paths.apply_moves(
            self.root,
            self.promised,
            lambda: not self.root.exists(_manifest_path(self.number + 1)),
        )
        return self

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or aborted runs that this snapshot does not reference, for a retention job."""
        referenced_paths = {
            part.write for name in self.tables for part in self._table(name).parts
        }
        return [
            self.root.path(f"{subfolder}/{name}")
            for subfolder in self.root.list()
            if subfolder != self.subfolder
            and _subfolder_prefix(0) <= subfolder < _subfolder_prefix(self.number + 1)
            for name in self.root.list(subfolder)
            if f"{subfolder}/{name}" not in referenced_paths
        ]

    def _table(self, name: str) -> RangePartitionedTable:
        if name not in self.tables:
            raise LookupError(f"No table {name} is published in {self.root.path()}")
        schema, key, parts = (
            self.tables[name][field_name] for field_name in ("schema", "key", "parts")
        )
        return RangePartitionedTable(
            self.root,
            StructType.fromJson(schema),
            key,
            [TablePart(*part) for part in parts],
        )


class Draft(Snapshot):
    """An uncommitted snapshot, initialized with the current snapshot's tables and metadata.

    As a context manager, it rolls back its writes on exit unless it was published.
    """

    def __init__(self, current: Snapshot):
        self._current = current
        self._own = StagingFolder(current.root, _subfolder_prefix(current.number + 1))
        tables = dict(current.tables)
        facts = dict(current.facts)
        super().__init__(
            current.root,
            current.number + 1,
            self._own.name,
            tables,
            facts,
            current.promised,
        )

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *_: object) -> None:
        # The manifest is the source of truth, since publishing can fail after it has been written.
        if (
            not self.root.exists(_manifest_path(self.number))
            or _load_snapshot(self.root, self.number).subfolder != self.subfolder
        ):
            self._own.remove()

    def replace(
        self, name: str, rows: DataFrame, by: DataSkippingKey | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the keys in `by`, with `rows`. Return the rows as written."""
        table = self._table_for(name, rows, by)
        path = f"{self.subfolder}/{name}"
        self._enter(
            name,
            table,
            table.update(path, rows, by.rows) if by else table.write(path, rows, None),
        )
        return self.read(name, by and by.rows)

    def append(
        self,
        name: str,
        rows: DataFrame,
        by: DataSkippingKey | None = None,
        merge: bool = True,
    ) -> DataFrame:
        """Append `rows` to the table and return them as written.

        Args:
            merge: Whether to compact the table's writes as they accumulate, which rewrites their rows.
        """
        table = self._table_for(name, rows, by)
        path = f"{self.subfolder}/{name}"
        new_parts = table.write(
            path, rows, by and by.rows, ranged=bool(by and by.ranged)
        )
        table = replace(table, parts=[*table.parts, *new_parts])
        self._enter(
            name,
            table,
            table.merged(f"{path}-merged") if merge and new_parts else table.parts,
        )
        return table.rows_of(new_parts)

    def with_stored(
        self, name: str, rows: DataFrame, keys: Collection[int] | None = None
    ) -> DataFrame:
        """Union `rows` with the matching columns of the stored table, if it exists."""
        return (
            rows.unionByName(self.read(name, keys).select(*rows.columns))
            if name in self.tables
            else rows
        )

    def publish(self, **facts: Any) -> Snapshot:
        """Commit this snapshot as the current one, merging `facts` into its metadata."""
        manifest = {
            name: getattr(self, name)
            for name in ("number", "subfolder", "tables", "promised")
        }
        self.root.create(
            _manifest_path(self.number),
            json.dumps(manifest | {"facts": self.facts | facts}),
        )
        return Snapshot(self.root, facts=self.facts | facts, **manifest)

    def present(self, names: Sequence[str], **facts: Any) -> Snapshot:
        """Publish the snapshot and move the named outputs from `folder` to their fixed paths under the root.

        Previous outputs move back to their own snapshot's subfolder, and the path of any output that
        this run did not write is left absent. If nothing would change, the current snapshot is kept
        and returned, so an identical rerun uses no extra storage.

        Raises:
            InputError: A fixed path contains data that no snapshot wrote. Nothing is published.
        """
        self.promised = fixed_paths.prepare_moves(self.root, self.subfolder, names)
        manifest_unchanged = (self.tables, self.facts | facts) == (
            self._current.tables,
            self._current.facts,
        )
        if (
            manifest_unchanged
            and self._current.number
            and fixed_paths.is_content_unchanged(self.root, self.promised)
        ):
            return self._current
        return self.publish(**facts).settle()

    def _table_for(
        self, name: str, rows: DataFrame, by: DataSkippingKey | None
    ) -> RangePartitionedTable:
        parts = self._table(name).parts if name in self.tables else []
        return RangePartitionedTable(
            self.root, rows.schema, by and by.sql, parts, by.order if by else ()
        )

    def _enter(
        self, name: str, table: RangePartitionedTable, parts: Sequence[TablePart]
    ) -> None:
        self.tables[name] = {
            "schema": table.schema.jsonValue(),
            "key": table.key,
            "parts": parts,
        }


def load_current_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Load the latest snapshot published in `folder` and complete any pending moves.

    Versions are consecutive, so the latest can be found without listing the manifests.
    """
    root, upper_bound = Folder(spark, folder), 1
    while root.exists(_manifest_path(upper_bound)):
        upper_bound *= 2
    latest_version = bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: not root.exists(_manifest_path(version)),
    )
    return (
        _load_snapshot(root, latest_version).settle()
        if latest_version
        else Snapshot(root)
    )


def begin_snapshot(spark: SparkSession, folder: str) -> Draft:
    """Begin a new snapshot based on the current snapshot of `folder`."""
    return load_current_snapshot(spark, folder).draft()


def publish_table(rows: DataFrame, folder: str, name: str, **facts: Any) -> DataFrame:
    """Publish a snapshot that overwrites table `name` with `rows`, and return the stored table."""
    with begin_snapshot(rows.sparkSession, folder) as snapshot:
        snapshot.replace(name, rows)
        return snapshot.publish(**facts).read(name)


def _load_snapshot(root: Folder, version: int) -> Snapshot:
    return Snapshot(root, **json.loads(root.read(_manifest_path(version))))


def _manifest_path(version: int) -> str:
    return f"_editions/{version:08d}.json"


def _subfolder_prefix(version: int) -> str:
    return f"edition-{version:08d}-"
