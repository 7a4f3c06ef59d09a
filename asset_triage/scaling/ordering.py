"""Row numbering, running totals and top-N without moving a whole table or large group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.scaling.checkpoints import SizedTable, checkpoint, measure
from asset_triage.scaling.columns import summarize


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, start: int = 0, **metrics: str
) -> SizedTable:
    """Sort ascending by the SQL expressions in `order` and assign consecutive row numbers.

    Rows are range-partitioned and numbered within each partition. Only one count per partition
    is collected, to compute the partition offsets. The result is checkpointed in sorted order.

    Args:
        metrics: SQL aggregates to compute in the same pass, as in `measure`.
    """
    sorted_df = df.orderBy(*map(F.expr, order)).selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _slot"
    )
    staged = measure(sorted_df, last_range="coalesce(max(_range), 0)", **metrics)

    offsets = [start] * (staged.metrics["last_range"] + 1)
    if len(offsets) > 1:
        partition_stats = summarize(
            staged.table, ["_range"], first_slot="min(_slot)", rows="count(1)"
        )
        next_row_number = start
        for partition_id, min_row_id, row_count in sorted(partition_stats.collect()):
            offsets[partition_id] = next_row_number - min_row_id
            next_row_number += row_count

    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return replace(
        staged,
        table=staged.table.selectExpr(
            f"_slot + {offset_expr} AS {name}", "* EXCEPT (_range, _slot)"
        ),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int = 1,
    name: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group, ordered by the SQL sort keys in `order`.

    If `name` is given, the row number is kept in that column. Spark also applies limits of up to
    1,000 before the shuffle, so a skewed group shuffles only `limit` rows per input partition.
    """
    rank_col = name or "_place"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    top_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {limit}"
    )
    return top_df if name else top_df.drop(rank_col)


def running_total(df: DataFrame, key: str, order: str, amount: str) -> DataFrame:
    """Add the `running_total` and `group_total` of `amount` for each `key`, ordered by `order`.

    Large groups are range-partitioned and summed per partition, so only one subtotal per partition
    is combined across the group. Keys must not be null. Tied rows share a partition and are summed
    in arbitrary order.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(key, order).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    offsets_df = summarize(
        partitioned_df, [key, "_range"], _subtotal=f"sum({amount})"
    ).selectExpr(
        key,
        "_range",
        f"sum(_subtotal) OVER (PARTITION BY {key} ORDER BY _range) - _subtotal AS _offset",
        f"sum(_subtotal) OVER (PARTITION BY {key}) AS group_total",
    )
    local_total_expr = f"sum({amount}) OVER (PARTITION BY {key}, _range ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return (
        partitioned_df.selectExpr("*", f"{local_total_expr} AS _within")
        .join(offsets_df, [key, "_range"])
        .selectExpr("*", "_offset + _within AS running_total")
        .drop("_range", "_offset", "_within")
    )
