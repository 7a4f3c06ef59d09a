"""Quality rules with adaptive thresholds per language and source, implemented in pure Spark SQL.

Values that are normal in one language are outliers in another, so thresholds come from the data.
Each metric is aggregated per group into a quantile sketch, wide interquartile range (IQR) fences are
computed from it, and the fences are joined back. A group without outliers therefore loses no rows.

The sketch counts values in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). It is a plain
table with 1% relative accuracy, merged by adding counts. This allows partial aggregation before the
shuffle for groups of any size, and keeps the result deterministic under task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from asset_triage.functions.sql import double_literal, identifier, string
from asset_triage.llm.expressions import (
    WORD_PATTERN,
    indices,
    let,
    isolate_columns,
    text_or_empty,
    words,
)
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import evaluate_once, summarize
from asset_triage.scaling.joins import lookup_join

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_DOCUMENTS = 30

_SKETCH_RELATIVE_ACCURACY = 0.01
_BUCKET_GROWTH_FACTOR = (1 + _SKETCH_RELATIVE_ACCURACY) / (
    1 - _SKETCH_RELATIVE_ACCURACY
)
# This bucket represents zero: `_BUCKET_GROWTH_FACTOR` raised to this power underflows.
_ZERO_BUCKET = -100_000
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class OutlierRule:
    """A metric used to reject outliers.

    Attributes:
        value: SQL expression over `COUNT_COLUMNS` that returns a non-negative number.
        least_spread: Lower bound on the IQR. Without it, a group of mostly zeros or duplicates
            would reject even the smallest deviation.
        has_floor: Whether unusually low values are rejected too.
    """

    name: str
    value: str
    least_spread: float
    has_floor: bool = False


RULES = (
    OutlierRule("word_length", "try_divide(word_chars, n_words)", 0.6, has_floor=True),
    OutlierRule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    OutlierRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    OutlierRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.12),
)


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    groups: Sequence[str] = GROUP_COLUMNS,
    rules: Sequence[OutlierRule] = RULES,
    least_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Compute text statistics and flag outliers, scanning the text only once.

    Returns every row without its text column. The columns from `add_text_stats` and `flag_outliers`
    are added, replacing any of the same name. Duplicate rows are counted and preserved. Empty input
    produces empty output.

    Args:
        least_documents: Minimum group size. Smaller groups use their parent group's fences, since
            their own quartiles would be unreliable. Set to 1 to give every group its own fences.
    """
    stats_df = checkpoint(add_text_stats(docs, text).drop(text))
    fences = compute_iqr_fences(
        build_sketches(stats_df, groups, rules), rules, least_documents=least_documents
    )
    return flag_outliers(stats_df, fences, groups, rules)


def add_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `COUNT_COLUMNS` and `base_failed` for each full text. Counts are 0 for null or empty text.

    `n_lines` counts lines containing a word, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts words covered by a repeated trigram. A text fails the base checks if it has
    fewer than `MIN_WORDS` words, or more than `MAX_REPEATED_PERCENT` percent of them are repeated.
    """
    work_df, restore = isolate_columns(docs, text=text_or_empty(text))
    lines = f"filter(split(text, {string(chr(10))}), line -> line RLIKE {string(WORD_PATTERN)})"
    trigram_hash = "xxhash64(words[at], words[at + 1], words[at + 2])"
    hashed_trigrams = f"transform({indices('size(words) - 2')}, at -> ({trigram_hash} & ~{_POSITION_MASK}L) | at)"
    tokenized_df = evaluate_once(work_df, words=words("text"), lines=lines).selectExpr(
        "*", f"sort_array({hashed_trigrams}) AS runs"
    )
    stats_df = evaluate_once(
        tokenized_df,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"bigint({_count_repeated_words()})",
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return restore(stats_df, *COUNT_COLUMNS, base_failed=failure_condition)


def build_sketches(
    stats_df: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    rules: Sequence[OutlierRule] = RULES,
) -> DataFrame:
    """Build quantile sketches as a count of `documents` per `group`, `rule` and `bucket`.

    Texts that failed the base checks are excluded. `group` is an array of the values of the `groups`
    columns, with null treated as a regular value.
    """
    metric_exprs = ", ".join(
        f"{string(rule.name)}, double({rule.value})" for rule in rules
    )
    metrics_df = stats_df.filter("NOT base_failed").selectExpr(
        f"{_group_key(groups)} AS group",
        f"stack({len(rules)}, {metric_exprs}) AS (rule, value)",
    )
    bucket_expr = f"if(value > 0, ceil(ln(value) / {double_literal(math.log(_BUCKET_GROWTH_FACTOR))}), {_ZERO_BUCKET}) AS bucket"
    return summarize(
        metrics_df.selectExpr("group", "rule", bucket_expr),
        ["group", "rule", "bucket"],
        documents="count(1)",
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches from several loads. Equivalent to sketching all their documents together."""
    return summarize(
        reduce(DataFrame.unionByName, sketches),
        ["group", "rule", "bucket"],
        documents="sum(documents)",
    )


def compute_iqr_fences(
    sketches: DataFrame,
    rules: Sequence[OutlierRule] = RULES,
    width: float = 3.0,
    least_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Compute `fences` for each `group`: a map from rule to inclusive `low` and `high` bounds.

    Fences are `width` IQRs outside the quartiles. Sketches are also rolled up from language and source
    to language and then to the whole corpus. A group with fewer than `least_documents` documents gets
    no row and falls back to a parent group. The corpus level has fences regardless of this minimum.
    """
    rollup_expr = "explode(transform(sequence(0, size(group)), depth -> slice(group, 1, depth))) AS group"
    cumulative_df = merge_sketches(
        sketches.selectExpr(rollup_expr, "rule", "bucket", "documents")
    ).selectExpr(
        "group",
        "rule",
        f"2 * pow({double_literal(_BUCKET_GROWTH_FACTOR)}, bucket) / {double_literal(1 + _BUCKET_GROWTH_FACTOR)} AS value",
        "sum(documents) OVER (PARTITION BY group, rule ORDER BY bucket) AS so_far",
        "sum(documents) OVER (PARTITION BY group, rule) AS total",
    )
    quartiles = summarize(
        cumulative_df.filter(f"total >= {least_documents} OR size(group) = 0"),
        ["group", "rule"],
        q1="min(value) FILTER (WHERE 4 * so_far >= total)",
        q3="min(value) FILTER (WHERE 4 * so_far >= 3 * total)",
    )

    def build_fence_expr(rule: OutlierRule) -> str:
        margin = f"{double_literal(width)} * greatest(q3 - q1, {double_literal(rule.least_spread)})"
        return f"named_struct('low', {f'q1 - {margin}' if rule.has_floor else '0D'}, 'high', q3 + {margin})"

    when_clauses = " ".join(
        f"WHEN {string(rule.name)} THEN {build_fence_expr(rule)}" for rule in rules
    )
    return summarize(
        quartiles,
        ["group"],
        fences=f"map_from_entries(collect_list((rule, CASE rule {when_clauses} END)))",
    )


def flag_outliers(
    stats_df: DataFrame,
    fences: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    rules: Sequence[OutlierRule] = RULES,
) -> DataFrame:
    """Add `broken_rules` (names of violated rules) and `kept` (passed all rules and base checks).

    Each text is checked against its most specific group that has fences, and passes if there is none.
    Bounds are inclusive.
    """
    ordered_fences = ", ".join(f"fences[{string(rule.name)}]" for rule in rules)
    lookup = measure(
        fences.selectExpr(
            "to_json(group) AS group", f"array({ordered_fences}) AS found"
        )
    )
    metric_exprs = ", ".join(
        f"struct({string(rule.name)} AS rule, double({rule.value}) AS value)"
        for rule in rules
    )
    work_df, restore = isolate_columns(
        stats_df,
        path=_group_key(groups),
        measures=f"array({metric_exprs})",
        failed="base_failed",
    )
    work_df = work_df.selectExpr("*", "NULL AS fences")
    for depth in range(len(groups), 0, -1):
        keyed_df = work_df.selectExpr("*", f"to_json(slice(path, 1, {depth})) AS group")
        joined_df = lookup_join(keyed_df, lookup, ["group"], "left")
        work_df = joined_df.selectExpr(
            "* EXCEPT (group, found, fences)", "coalesce(fences, found) AS fences"
        )
    work_df = work_df.withColumn(
        "corpus_fences", lookup.table.filter("group = '[]'").select("found").scalar()
    )
    violations_expr = """array_compact(zip_with(measures, coalesce(fences, corpus_fences, array()),
        (measure, fence) -> if(measure.value < fence.low OR measure.value > fence.high, measure.rule, NULL)))"""
    flagged_df = work_df.selectExpr("*", f"{violations_expr} AS broken_rules")
    return restore(
        flagged_df, "broken_rules", kept="NOT failed AND size(broken_rules) = 0"
    )


def _group_key(groups: Sequence[str]) -> str:
    return f"CAST(array({', '.join(f'string({identifier(name)})' for name in groups)}) AS array<string>)"


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by repeated trigrams.

    `runs` holds sorted trigram hashes with the word position in their low bits. Only trigrams whose
    hash matches an adjacent one are materialized as strings and sorted again, which keeps the count
    exact despite hash collisions and still cheap.
    """
    same_hash = " OR ".join(
        f"shiftright(run ^ get(runs, at {sign} 1), 31) = 0" for sign in "-+"
    )
    candidate_positions = f"transform(filter(runs, (run, at) -> {same_hash}), run -> int(run & {_POSITION_MASK}))"
    trigram_struct = "named_struct('run', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'first', at)"
    same_trigram = " OR ".join(
        f"item.run = get(spelled, at {sign} 1).run" for sign in "-+"
    )
    covered_positions = f"transform(filter(spelled, (item, at) -> {same_trigram}), item -> sequence(item.first, item.first + 2))"
    count_expr = f"size(array_distinct(flatten({covered_positions})))"
    return let(
        "spelled",
        f"sort_array(transform({candidate_positions}, at -> {trigram_struct}))",
        count_expr,
    )
