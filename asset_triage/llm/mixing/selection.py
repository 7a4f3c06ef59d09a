"""Aggregate token counts by pattern, plan the mix, and sample whole documents with the `draw` module."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from asset_triage.errors import InputError
from asset_triage.functions.sql import identifier
from asset_triage.llm.expressions import indices, isolate_columns
from asset_triage.llm.mixing.draw import count_sampling_groups, sample_copies
from asset_triage.llm.mixing.flow import (
    Arc,
    Source,
    solve_min_cost_flow,
    allocate_budget,
)
from asset_triage.scaling.checkpoints import measure
from asset_triage.scaling.columns import summarize

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    Attributes:
        counted: Every input row with `copies`, the number of times it appears in the mix.
        repeated: The input rows, each repeated `copies` times, with their columns unchanged.
        quotas: One row per `source`, with its `source_size`, its `target` and the tokens `routed` to it.
        flows: The number of tokens each pattern supplies to each of its sources.
    """

    counted: DataFrame
    repeated: DataFrame
    quotas: DataFrame
    flows: dict[Arc, int]


def cyclic_weights(*weights: float) -> Weights:
    """Assign `weights` round-robin to the sources, which are sorted by code point with nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights), strict=False))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: str,
    sources: str = "source",
    identity: str = "doc_id",
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> Mix:
    """Compute a copy count for each document so that per-source token totals follow `weights`.

    The token budget is `share` times the corpus size. Each source's target is capped at `max_repeats`
    times its size, and no document is sampled more than `max_repeats` times. Each pattern gets as close
    to its planned token count as whole documents allow, overshooting on a tie. A very long document is
    therefore selected if that reduces the error, but never if it exceeds twice its pattern's planned
    count, even if the pattern then contributes nothing. The result depends only on the rows and the seed.

    Null is treated as a regular source, and a null or empty source array maps to it. Sources without a
    weight contribute nothing. Null and negative sizes count as 0. Duplicate rows, and rows with a duplicate
    or null `identity`, are counted and sampled individually. Empty input produces empty results.

    Args:
        weights: A mapping from source to weight, or a function that builds one from the sorted sources.
        size: SQL expression for a document's token count.
        sources: Name of a column holding one source or an array of sources.
        identity: SQL expression that is hashed with `seed` to get a document's sampling key (`ticket`).
        max_patterns: Maximum number of distinct source sets the plan may hold in memory.

    Raises:
        InputError: The number of patterns exceeds `max_patterns`.
    """
    sources_expr = identifier(sources)
    if docs.schema[sources].dataType.typeName() != "array":
        sources_expr = f"array({sources_expr})"
    source_set_expr = f"if(array_size({sources_expr}) > 0, array_distinct(CAST({sources_expr} AS array<string>)), array(string(NULL)))"
    work_df, restore = isolate_columns(
        docs,
        pattern=f"to_json(sort_array({source_set_expr}))",
        ticket=f"xxhash64({seed}, {identity})",
        size=f"greatest(bigint({size}), 0L)",
    )
    groups = count_sampling_groups(work_df)
    totals = measure(summarize(groups, ["pattern"], size="sum(size * rows)"))
    if totals.rows > max_patterns:
        raise InputError(
            f"The documents have {totals.rows} sets of sources; group them, or raise max_patterns"
        )
    pattern_rows = {
        tuple(json.loads(row.pattern)): row for row in sorted(totals.table.collect())
    }

    source_sizes: Counter[Source] = Counter()
    for pattern, row in pattern_rows.items():
        source_sizes.update(dict.fromkeys(pattern, row.size))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = allocate_budget(
        Fraction(share) * sum(row.size for row in pattern_rows.values()),
        weights(sorted_sources) if callable(weights) else weights,
        {source: max_repeats * source_sizes[source] for source in sorted_sources},
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = solve_min_cost_flow(
        {pattern: row.size for pattern, row in pattern_rows.items()},
        quotas,
        max_repeats,
    )

    supplied, routed = Counter(), Counter()
    for (pattern, source), tokens in flows.items():
        supplied[pattern] += tokens
        routed[source] += tokens
    spark = docs.sparkSession
    plan = [
        (row.pattern, *divmod(supplied[pattern], max(row.size, 1)), max_repeats)
        for pattern, row in pattern_rows.items()
    ]
    sampled = sample_copies(
        work_df,
        groups,
        _table(spark, plan, "pattern string, passes long, rest long, max_repeats long"),
    )
    summary = [
        (source, source_sizes[source], float(targets[source]), routed[source])
        for source in sorted_sources
    ]
    return Mix(
        counted=restore(sampled, "copies"),
        repeated=restore(
            sampled.selectExpr("*", f"explode({indices('copies')}) AS copy")
        ),
        quotas=_table(
            spark,
            summary,
            "source string, source_size bigint, target double, routed bigint",
        ),
        flows=flows,
    )


def _table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
