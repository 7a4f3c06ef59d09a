"""Sample whole documents according to a mix plan.

Every document in a pattern is selected once for each full pass the plan makes over that pattern. For the
remaining tokens, documents are sorted by a seeded hash (`ticket`) and selected up to a cutoff. `nearest`
then minimizes the residual error by adjusting a few copy counts. The selection is thus one rule per
pattern plus a few overrides, which avoids shuffling the document text.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.llm.mixing.nearest import correct_draw
from asset_triage.scaling.checkpoints import SizedTable, checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join
from asset_triage.scaling.ordering import running_total

_SAMPLING_GROUP_KEYS = ["pattern", "ticket", "size"]
_DEFAULT_COPIES_EXPR = "(passes + int(coalesce(ticket < cutoff, false)))"


def sample_copies(docs: DataFrame, groups: DataFrame, plan: DataFrame) -> DataFrame:
    """Add a `copies` column to a DataFrame with `pattern`, `ticket` and `size` columns.

    Args:
        groups: The result of `count_sampling_groups(docs)`.
        plan: One row per `pattern`, with its full `passes`, remaining tokens (`rest`) and `max_repeats`.
    """
    rules = _compute_cutoffs(groups, plan)
    overrides = _find_copy_overrides(lookup_join(groups, rules, ["pattern"]))
    ticket_overrides = summarize(
        overrides.table, ["pattern", "ticket", "is_shared"], taken="max(taken)"
    )
    with_rules = lookup_join(docs, rules, ["pattern"], "left")
    joined = lookup_join(
        with_rules,
        replace(overrides, table=ticket_overrides),
        ["pattern", "ticket"],
        "left",
    )
    unshared = joined.filter("is_shared IS NOT TRUE").selectExpr(
        *docs.columns, f"coalesce(taken, {_DEFAULT_COPIES_EXPR}) AS copies"
    )
    if not overrides.metrics["shared"]:
        return unshared
    shared = joined.filter("is_shared").selectExpr(
        *docs.columns, f"{_DEFAULT_COPIES_EXPR} AS by_rule"
    )
    return unshared.unionByName(
        _distribute_group_copies(shared, overrides).select(*unshared.columns)
    )


def count_sampling_groups(docs: DataFrame) -> DataFrame:
    """Count `rows` per (pattern, ticket, size) group, and flag tickets shared by multiple rows of a pattern."""
    groups = summarize(docs, _SAMPLING_GROUP_KEYS, rows="count(1)")
    return checkpoint(
        groups.selectExpr(
            "*", "sum(rows) OVER (PARTITION BY pattern, ticket) > 1 AS is_shared"
        )
    )


def _compute_cutoffs(groups: DataFrame, plan: DataFrame) -> SizedTable:
    """Add each pattern's `cutoff` to the plan: the first ticket at which the running token total exceeds `rest`."""
    cumulative = running_total(
        groups.selectExpr("*", "struct(ticket, size) AS place"),
        "pattern",
        "place",
        "size * rows",
    )
    # The plan is safe to broadcast because the caller has checked the number of patterns.
    cutoff_groups = cumulative.join(
        F.broadcast(plan.filter("rest > 0")), "pattern"
    ).filter("running_total > rest AND running_total - size * rows <= rest")
    return measure(
        plan.join(
            cutoff_groups.selectExpr("pattern", "ticket AS cutoff"), "pattern", "left"
        )
    )


def _find_copy_overrides(groups_with_rules: DataFrame) -> SizedTable:
    """Return the sampling groups whose copy count (`taken`) differs from the default given by their pattern's rule."""
    adjustable_groups = groups_with_rules.filter("rest > 0 AND size > 0")
    sizes = summarize(
        adjustable_groups,
        ["pattern", "size", "passes", "rest", "max_repeats"],
        rows="sum(rows)",
        drawn=f"sum(rows * {_DEFAULT_COPIES_EXPR})",
        next_in_line="sum(if(ticket = cutoff, rows, 0))",
        rank="min(xxhash64(ticket))",
    ).selectExpr(
        "*",
        "rest - sum(size * (drawn - passes * rows)) OVER (PARTITION BY pattern) AS gap",
    )
    adjustments = measure(
        sizes.groupBy("pattern").applyInArrow(
            correct_draw, "pattern string, size long, wanted long"
        )
    )

    affected = lookup_join(
        adjustable_groups, adjustments, ["pattern", "size"]
    ).selectExpr("*", "struct(pattern, size) AS kind")
    prior_rows = "running_total - rows"
    taken_expr = f"wanted DIV group_total * rows + least(greatest(wanted % group_total - ({prior_rows}), 0), rows) AS taken"
    overrides = (
        running_total(affected, "kind", "ticket", "rows")
        .selectExpr("*", taken_expr)
        .filter(f"taken != rows * {_DEFAULT_COPIES_EXPR}")
    )
    return measure(
        overrides.select(*_SAMPLING_GROUP_KEYS, "rows", "is_shared", "taken"),
        shared="count_if(is_shared)",
    )


def _distribute_group_copies(docs: DataFrame, overrides: SizedTable) -> DataFrame:
    """Distribute each sampling group's copies across its rows.

    Rows are numbered with range partitioning because a group can be arbitrarily large.
    """
    row_hash = f"xxhash64(to_json(struct({', '.join(docs.columns)})))"
    group_key = f"struct({', '.join(_SAMPLING_GROUP_KEYS)}) AS lot"
    sort_key = f"struct({row_hash}, spark_partition_id()) AS place"
    joined = lookup_join(
        docs.selectExpr("*", group_key, sort_key),
        overrides,
        _SAMPLING_GROUP_KEYS,
        "left",
    )
    numbered = running_total(joined, "lot", "place", "1")
    return numbered.selectExpr(
        "*",
        "coalesce(taken DIV rows + int(running_total <= taken % rows), by_rule) AS copies",
    )
