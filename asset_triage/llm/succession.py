"""Pair each row with the next in a global ordering, without sending a whole table or a hot key to one task.

Rows are range-partitioned using the keys of actual rows as boundaries. Each boundary row is also replicated
to the preceding partition, so one shuffle of the rows and a per-partition window are enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import identifier
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import evaluate_once, summarize
from asset_triage.scaling.joins import lookup_join, get_shuffle_partitions

# Duplicate rows are counted before the shuffle, then regenerated in batches of this size.
COPIES_PER_PORTION = 1000


def with_next_row(
    rows: DataFrame,
    key: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add a `next` struct holding the following row in descending `key` order. The last row wraps to the first.

    Null keys sort last. Ties are broken by a hash of all columns, which spreads tied rows across
    partitions and keeps duplicates adjacent. A single row is paired with itself, and empty input gives
    empty output. Map columns and column names starting with an underscore are not supported.

    Args:
        prepare: Adds columns that are also included in `next`. They are computed after the shuffle, once per row.
    """
    row_struct = f"struct({', '.join(map(identifier, rows.columns))})"
    key_col = identifier(key)
    # Hash with two seeds so that collisions do not make distinct rows look like duplicates, even on a very hot key.
    null_flags = ", ".join(f"{identifier(name)} IS NULL" for name in rows.columns)
    hashes = ", ".join(
        f"xxhash64({seed}, {null_flags}, {row_struct}) AS hash_{seed}"
        for seed in range(2)
    )
    keyed_df = evaluate_once(rows, _place=f"struct({key_col} AS key, {hashes})")
    key_counts = measure(
        summarize(keyed_df, ["_place"], _copies="count(1)"),
        repeated="count_if(_copies > 1)",
    )
    if not key_counts.metrics["repeated"]:
        return _pair_distinct(keyed_df, key_counts.table, prepare)

    flagged_df = lookup_join(
        keyed_df, measure(key_counts.table.filter("_copies > 1")), ["_place"], "left"
    )
    deduplicated_df = checkpoint(
        flagged_df.filter("_copies IS NOT NULL").dropDuplicates(["_place"])
    )
    distinct_df = (
        flagged_df.filter("_copies IS NULL")
        .unionByName(deduplicated_df)
        .select(*map(identifier, keyed_df.columns))
    )
    batches_df = deduplicated_df.selectExpr(
        "*", f"explode(sequence(2, _copies, {COPIES_PER_PORTION})) AS _first"
    )
    duplicates_df = batches_df.repartition(
        get_shuffle_partitions(rows.sparkSession), "_place", "_first"
    ).selectExpr(
        f"inline(array_repeat({row_struct}, int(least(_copies - _first + 1, {COPIES_PER_PORTION}))))"
    )
    return _pair_distinct(distinct_df, key_counts.table, prepare).union(
        prepare(duplicates_df).selectExpr("*", "struct(*) AS next")
    )


def _pair_distinct(
    keyed_df: DataFrame, places: DataFrame, prepare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    num_partitions = get_shuffle_partitions(keyed_df.sparkSession)
    keys_by_partition = places.repartitionByRange(num_partitions, "_place").groupBy(
        F.spark_partition_id()
    )
    # One upper bound per partition. As a scalar subquery, the array is held once per task, not copied into every row.
    upper_bounds = checkpoint(
        keys_by_partition.agg(F.max("_place").alias("top")).selectExpr(
            "sort_array(collect_list(top))"
        )
    ).scalar()

    partition_id = F.col("_run")
    assigned_df = keyed_df.withColumn("_run", F.lit(0))
    for step in (2**bit for bit in reversed(range(num_partitions.bit_length()))):
        exceeds_bound = F.get(upper_bounds, partition_id + step - 1) < F.col("_place")
        assigned_df = assigned_df.withColumn(
            "_run", F.when(exceeds_bound, partition_id + step).otherwise(partition_id)
        )
    replica_flags = F.when(
        F.get(upper_bounds, partition_id) == F.col("_place"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    target_partition = (partition_id + F.col("_is_guest").cast("int")) % F.size(
        upper_bounds
    )
    replicated_df = assigned_df.withColumn(
        "_is_guest", F.explode(replica_flags)
    ).withColumn("_run", target_partition)
    prepared_df = prepare(replicated_df.repartitionById(num_partitions, "_run"))
    data_cols = [
        identifier(name)
        for name in prepared_df.columns
        if name not in ("_place", "_run", "_is_guest")
    ]
    lead_expr = f"lead(struct({', '.join(data_cols)})) OVER (PARTITION BY _run ORDER BY _is_guest, _place DESC) AS next"
    return (
        prepared_df.selectExpr(*data_cols, lead_expr, "_is_guest")
        .filter("NOT _is_guest")
        .drop("_is_guest")
    )
