"""Group documents by fingerprint. Exact duplicates share one, so only distinct fingerprints are searched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import identifier
from asset_triage.llm.expressions import isolate_columns
from asset_triage.llm.simhash.fingerprints import SHINGLE_WORDS, simhash
from asset_triage.llm.simhash.search import HAMMING_RADIUS, group_fingerprints
from asset_triage.scaling.checkpoints import SizedTable, checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join


def group_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id`, the minimum key in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null key are
    also matched, but `component_id` is null only if every key in the group is null. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _fingerprint_documents(docs, identifier(key), text, shingle_words)
    representatives = _find_group_representatives(fingerprints, radius)
    return lookup_join(
        fingerprints, representatives, ["fingerprint"], "left"
    ).selectExpr(
        f"key AS {identifier(key)}",
        "fingerprint",
        "coalesce(leader, key) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, with its columns unchanged.

    The row with the minimum key is kept, with nulls sorted last. Ties are broken by the hash of the
    text and then of the full row, so identical rows are deduplicated as well.
    """
    quoted_key = identifier(key)
    quoted_text = identifier(text)
    identity_expr = f"struct({quoted_key} IS NULL AS unnamed, {quoted_key} AS key, xxhash64({quoted_text}) AS text)"
    fingerprints = _fingerprint_documents(docs, identity_expr, text, shingle_words)
    grouped_df = lookup_join(
        fingerprints, _find_group_representatives(fingerprints, radius), ["fingerprint"]
    )
    dedup_lookup = summarize(
        grouped_df.selectExpr("to_json(key) AS name", "key <=> leader AS leads"),
        ["name", "leads"],
        n="count(1)",
    )
    # Most rows are singletons or representatives that occur only once, and need no lookup entry.
    dedup_lookup = measure(
        dedup_lookup.filter("NOT leads OR n > 1").drop("n"), repeated="count_if(leads)"
    )

    work_df, restore = isolate_columns(docs, name=f"to_json({identity_expr})")
    deduplicated_df = (
        lookup_join(work_df, dedup_lookup, ["name"], "left")
        .filter("leads IS NULL")
        .drop("leads")
    )
    if dedup_lookup.metrics["repeated"]:
        tied_df = lookup_join(
            work_df, measure(dedup_lookup.table.filter("leads")), ["name"]
        )
        row_struct = f"struct({', '.join(work_df.columns)})"
        resolved_df = summarize(
            tied_df,
            ["name"],
            whole=f"min_by({row_struct}, xxhash64(to_json({row_struct})))",
        )
        deduplicated_df = deduplicated_df.unionByName(resolved_df.select("whole.*"))
    return restore(deduplicated_df)


def _fingerprint_documents(
    docs: DataFrame, key_expr: str, text: str, shingle_words: int
) -> DataFrame:
    fingerprint = simhash(text, shingle_words)
    return checkpoint(
        docs.select(F.expr(key_expr), fingerprint).toDF("key", "fingerprint")
    )


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> SizedTable:
    """Map each fingerprint to the minimum `key` in its group, for groups with more than one row."""
    distinct_df = checkpoint(
        summarize(fingerprints, ["fingerprint"], first="min(key)", copies="count(1)")
    )
    labelled_df = distinct_df.join(
        group_fingerprints(distinct_df, radius), "fingerprint", "left"
    )
    members = checkpoint(
        labelled_df.filter("label IS NOT NULL OR copies > 1").selectExpr(
            "fingerprint", "first", "coalesce(label, fingerprint) AS label"
        )
    )
    representatives = measure(summarize(members, ["label"], leader="min(first)"))
    return measure(
        lookup_join(members, representatives, ["label"]).select("fingerprint", "leader")
    )
