"""Range-partitioned Parquet tables with size-based partitions and data skipping by key.

Partitioning by day creates thousands of small files when data arrives late, while one folder per write
cannot be pruned. Each write is therefore partitioned into *spans*, or ranges of consecutive keys: a
high-volume day gets its own span, with as many files as it needs, and low-volume days share one. Files
can be sorted by a finer-grained column, such as the hour, so that Parquet's page index also skips most
of a large span.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from asset_triage.sinks.files import Folder

# Target in-memory size of a span, estimated at 8 bytes per column value.
SPAN_BYTES = 8 * 1024 * 1024
# Number of writes at one level that are compacted into one write at the next. After n appends,
# a table has fewer than this many writes for each digit of n in this base.
WRITES_PER_MERGE = 8
# Maximum number of ranges in a pushdown predicate.
MAX_PUSHDOWN_RANGES = 16

_SPAN_COLUMN = "span"


@dataclass(frozen=True)
class DataSkippingKey:
    """The key used to partition a table and prune its reads.

    Attributes:
        sql: A SQL expression that evaluates to a non-null integer.
        rows: The approximate row count for each key value.
        order: The columns that each file is sorted by, for readers that filter them with `covering`.
        ranged: Whether the appended rows are already range-partitioned by the key, and so need no shuffle.
    """

    sql: str
    rows: Mapping[int, int]
    order: Sequence[str] = ()
    ranged: bool = False


class TablePart(NamedTuple):
    """The folder of one `write`, or its span from key `first` to `last`. `level` is its compaction level."""

    write: str
    level: int = 0
    first: int | None = None
    last: int | None = None
    rows: int | None = None

    @property
    def path(self) -> str:
        """The folder containing this part's files, relative to the root."""
        return (
            self.write
            if self.first is None
            else f"{self.write}/{_SPAN_COLUMN}={self.first}"
        )


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table of immutable `parts` under `root`. Write operations return a new list of parts."""

    root: Folder
    schema: StructType
    key: str | None
    parts: Sequence[TablePart]
    order: Sequence[str] = ()

    def read(self, keys: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only those matching `keys`, skipping spans that cannot contain them."""
        if keys is None:
            return self.rows_of(self.parts)
        pruned_df = self.rows_of(self._holding(keys))
        return pruned_df.filter(_in_list_sql(self.key, keys))

    def rows_of(self, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given parts."""
        return self.root.spark.read.schema(self.schema).parquet(
            *[self.root.path(part.path) for part in parts]
        )

    def write(
        self,
        place: str,
        rows: DataFrame,
        counts: Mapping[int, int] | None,
        level: int = 0,
        ranged: bool = False,
    ) -> list[TablePart]:
        """Write `rows` to a new folder in one job, partitioned into spans if per-key `counts` are given."""
        if counts is None:
            rows.write.parquet(self.root.path(place))
            return [TablePart(place, level)]
        spans = [
            TablePart(place, level, *span)
            for span in compute_key_ranges(counts, SPAN_BYTES / (8 * len(self.schema)))
        ]
        with_span_df = rows.selectExpr(
            "*",
            f"{_binary_search_sql([span.first for span in spans], self.key)} AS {_SPAN_COLUMN}",
        )
        sorted_df = (
            with_span_df if ranged else with_span_df.hint("rebalance", _SPAN_COLUMN)
        ).sortWithinPartitions(_SPAN_COLUMN, *self.order)
        sorted_df.write.partitionBy(_SPAN_COLUMN).parquet(
            self.root.path(place), compression="zstd"
        )
        written_paths = {f"{place}/{name}" for name in self.root.list(place)}
        return [span for span in spans if span.path in written_paths]

    def update(
        self, place: str, rows: DataFrame, counts: Mapping[int, int]
    ) -> list[TablePart]:
        """Overwrite the keys in `counts` with `rows`. Other keys in the affected spans are rewritten unchanged."""
        affected_parts = self._holding(counts)
        if shared_parts := [
            part
            for part in affected_parts
            if not all(key in counts for key in range(part.first, part.last + 1))
        ]:
            rows = rows.unionByName(
                self.rows_of(shared_parts).filter(
                    f"NOT {_in_list_sql(self.key, counts)}"
                )
            )
        new_parts = self.write(place, rows, Counter(counts) | self._count(shared_parts))
        return [part for part in self.parts if part not in affected_parts] + new_parts

    def merged(self, place: str) -> list[TablePart]:
        """Compact the latest writes once `WRITES_PER_MERGE` share a level, cascading to higher levels that fill up."""
        writes = list(dict.fromkeys((part.write, part.level) for part in self.parts))
        writes_to_compact, level = [writes.pop()] if writes else [], 0
        while [write_level for _, write_level in writes[1 - WRITES_PER_MERGE :]] == [
            level
        ] * (WRITES_PER_MERGE - 1):
            writes_to_compact += [writes.pop() for _ in range(WRITES_PER_MERGE - 1)]
            level += 1
        if not level:
            return list(self.parts)
        parts = [
            part for part in self.parts if (part.write, part.level) in writes_to_compact
        ]
        compacted_parts = self.write(
            place, self.rows_of(parts), self._count(parts) if self.key else None, level
        )
        return [*self.parts[: -len(parts)], *compacted_parts]

    def _holding(self, keys: Collection[int]) -> list[TablePart]:
        sorted_keys = sorted(keys)
        return [
            part
            for part in self.parts
            if bisect_left(sorted_keys, part.first)
            < bisect_left(sorted_keys, part.last + 1)
        ]

    def _count(self, parts: Sequence[TablePart]) -> Counter[int]:
        """Count rows per key. Only multi-key spans need to be scanned, and those are small."""
        counts: Counter[int] = Counter()
        for part in parts:
            counts[part.first] += part.rows * (part.first == part.last)
        if multi_key_parts := [part for part in parts if part.first < part.last]:
            counts.update(
                dict(
                    self.rows_of(multi_key_parts)
                    .groupBy(F.expr(self.key))
                    .count()
                    .collect()
                )
            )
        return +counts


def compute_key_ranges(
    counts: Mapping[int, int], target_rows: float
) -> list[tuple[int, int, int]]:
    """Return the first key, last key and row count of each span.

    A key with at least `target_rows` rows gets its own span. Smaller keys are grouped until they reach that size.
    """
    spans: list[tuple[int, int, int]] = []
    for key, row_count in sorted(counts.items()):
        if spans and max(spans[-1][2], row_count) < target_rows:
            spans[-1] = (spans[-1][0], key, spans[-1][2] + row_count)
        else:
            spans.append((key, key, row_count))
    return spans


def covering(column: str, ranges: Collection[tuple[int, int]]) -> str:
    """Build a SQL pushdown predicate that covers all of the disjoint `ranges`.

    The closest ranges are merged to stay within `MAX_PUSHDOWN_RANGES`, so values between them may also match.
    """
    if not ranges:
        return "false"
    lower_bounds, upper_bounds = zip(*sorted(ranges), strict=True)
    widest_gaps = sorted(
        range(1, len(lower_bounds)), key=lambda i: upper_bounds[i - 1] - lower_bounds[i]
    )[: MAX_PUSHDOWN_RANGES - 1]
    range_groups = pairwise([0, *sorted(widest_gaps), len(lower_bounds)])
    return " OR ".join(
        f"{column} >= {lower_bounds[start]} AND {column} <= {upper_bounds[end - 1]}"
        for start, end in range_groups
    )


def _in_list_sql(key: str | None, values: Collection[int]) -> str:
    return f"({key}) IN ({', '.join(map(str, values))})" if values else "false"


def _binary_search_sql(lower_bounds: Sequence[int], key: str | None) -> str:
    """Build a SQL expression that binary-searches the sorted `lower_bounds` for the span containing `key`."""
    if len(lower_bounds) <= 1:
        return f"{lower_bounds[0] if lower_bounds else 0}L"
    left = lower_bounds[: len(lower_bounds) // 2]
    right = lower_bounds[len(lower_bounds) // 2 :]
    return f"if({key} < {right[0]}, {_binary_search_sql(left, key)}, {_binary_search_sql(right, key)})"
