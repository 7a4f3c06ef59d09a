"""A skew-resistant join between a large fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_triage.functions.sql import double_literal, identifier
from asset_triage.scaling.checkpoints import SizedTable, measure

BROADCAST_LIMIT_SETTING = "spark.assetTriage.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

_SAMPLE_FRACTION = 0.01
# Target size of a hot key's salt buckets, as a fraction of the average partition size.
_SALT_BUCKET_FRACTION = 0.25


def fits_broadcast(lookup: SizedTable) -> bool:
    """Return whether the table's measured size is within the session's broadcast limit."""
    return lookup.size <= get_broadcast_limit(lookup.table.sparkSession)


def sample_keys(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection in `lookup_join`. The sample never affects the join result."""
    return df.sample(fraction=_SAMPLE_FRACTION, seed=0)


def build_hot_key_filter(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> Column | None:
    """Build a filter for keys that could skew a shuffle, or return None if no key has roughly `min_rows` or more.

    Only the key columns are scanned, and counts are estimated with `sample_keys`. The number of
    shuffle partitions bounds how many keys are collected to the driver.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = sample_keys(df.select(key_hash.alias("key"))).groupBy("key").count()
    hot_key_counts = key_counts.filter(
        F.col("count") >= min_rows * _SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    hot_keys = hot_key_counts.take(
        int(get_shuffle_partitions(df.sparkSession) / _SALT_BUCKET_FRACTION)
    )
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def lookup_join(
    fact_df: DataFrame,
    lookup: SizedTable,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join `fact_df` (inner or left) to a lookup table that has few rows per key.

    The lookup is broadcast if its measured size allows. Otherwise both sides are shuffled, and
    each hot key is salted in proportion to its share of the fact rows. Fact rows with a null
    join key never match and are distributed across all tasks.

    Args:
        sample: Fact rows sampled with `sample_keys`, for callers that can sample before expensive steps.
    """
    if fact_df.isStreaming:
        raise TypeError(
            "A stream cannot be sampled for hot keys; join each of its batches instead"
        )
    if any(
        fact_df.schema[key].dataType != lookup.table.schema[key].dataType
        for key in keys
    ):
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides, to hash alike"
        )
    if fits_broadcast(lookup):
        return fact_df.join(F.broadcast(lookup.table), list(keys), how)

    spark = fact_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    salted_dfs = salt_join_sides(fact_df, lookup.table, keys, num_partitions, sample)
    salted_fact_df, salted_lookup_df = (
        df.repartitionById(num_partitions, "_salt") for df in salted_dfs
    )
    # A hash join avoids sorting the fact table, but each lookup partition must fit in memory.
    strategy = (
        "shuffle_hash"
        if lookup.size / num_partitions <= get_broadcast_limit(spark)
        else "merge"
    )
    return salted_fact_df.join(
        salted_lookup_df.hint(strategy), [*keys, "_salt"], how
    ).drop("_salt")


def salt_join_sides(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` column with the target partition ID to both sides, without shuffling them.

    A hot key's fact rows are split across several partitions, and its lookup rows are replicated to each.
    """
    hot_keys_df = _find_hot_keys(
        sample_keys(fact_df) if sample is None else sample, keys, num_partitions
    )

    def add_salt(df: DataFrame, bucket_expr: str) -> DataFrame:
        # Select `_pieces` first: Spark 4.1 loses track of a generator's input if it follows a pruned struct.
        columns = [identifier(name) for name in df.columns]
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.xxhash64(*keys) == F.col("_hot_key"), "left"
        ).select("_pieces", *columns)
        # Assign a key's salt buckets to consecutive partitions, since hashing them would cause collisions.
        salt_expr = f"int(pmod(bigint(hash({', '.join(keys)})) + _piece, {num_partitions})) AS _salt"
        return joined_df.selectExpr(*columns, f"{bucket_expr} AS _piece").selectExpr(
            *columns, salt_expr
        )

    # Salt by input partition ID. Unlike a random salt, it is stable across task retries.
    # Unlike a row hash, it also spreads out duplicate rows.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted_fact_df = add_salt(
        fact_df,
        f"pmod(spark_partition_id(), if({has_null_key}, {num_partitions}, coalesce(_pieces, 1)))",
    )
    return salted_fact_df, add_salt(
        lookup_df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the initial AQE count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's size limit, in bytes, for a single broadcast by this library."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _find_hot_keys(
    sample: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Find the keys that need multiple salt buckets. Returns under `num_partitions / _SALT_BUCKET_FRACTION` rows."""
    key_counts = measure(
        sample.groupBy(F.xxhash64(*keys).alias("_hot_key")).count(), total="sum(count)"
    )
    rows_per_bucket = max(
        (key_counts.metrics["total"] or 0) * _SALT_BUCKET_FRACTION / num_partitions, 1.0
    )
    num_buckets_expr = f"int(least(ceil(count / {double_literal(rows_per_bucket)}), {num_partitions})) AS _pieces"
    return key_counts.table.selectExpr("_hot_key", num_buckets_expr).filter(
        "_pieces > 1"
    )
