"""Contamination results per benchmark item, for evaluating a model trained on the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.functions.sql import identifier
from asset_triage.llm.expressions import isolate_columns, valid_utf8_or_empty
from asset_triage.scaling.checkpoints import measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join


def leaks_by_item(
    findings: DataFrame, benchmark: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Aggregate `find_contamination` output by `item_id` (as a string), counting leaking documents in `n_documents`.

    `worst_document` is the `key` of the document with the highest fraction of leaked words, `worst_share`.
    Ties go to the smallest key, nulls first. Both columns are null for items that never leak, and so for
    all items if there are no documents. Duplicate documents each count, a null `item_id` is treated as
    empty, and other columns are ignored. Each task shuffles one row per item, however often it leaks.
    """
    leaks = findings.selectExpr(
        f"struct(-try_divide(n_hit, n_words) AS rank, {identifier(key)} AS document) AS leak",
        "items",
    ).selectExpr("leak", "explode(items) AS item_id")
    items = benchmark.selectExpr(f"{valid_utf8_or_empty('item_id')} AS item_id")
    return summarize(
        leaks.unionByName(items, allowMissingColumns=True),
        ["item_id"],
        n_documents="count(leak)",
        worst_document="min(leak).document",
        worst_share="-min(leak).rank",
    )


def unleaked_items(findings: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the `benchmark` rows, unchanged, whose item does not appear in the `find_contamination` output.

    Rows with the same `item_id` are kept or dropped together, with null treated as empty.
    If there are no documents, all rows are kept.
    """
    leaked_items = (
        findings.selectExpr("explode(items) AS item")
        .distinct()
        .selectExpr("item", "true AS is_leaked")
    )
    work_df, restore_columns = isolate_columns(
        benchmark, item=valid_utf8_or_empty("item_id")
    )
    return restore_columns(
        lookup_join(work_df, measure(leaked_items), ["item"], "left").filter(
            "is_leaked IS NULL"
        )
    )
