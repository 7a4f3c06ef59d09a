"""Queries that run the corpus operators with default settings on the tables in a directory.

Each query returns a flat audit table with one row per document, page or piece. Large outputs are
replaced by digests so that two runs or two corpora are easy to compare.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_triage.functions.sql import identifier
from asset_triage.llm.chat import (
    SEGMENT_CHARS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from asset_triage.llm.classifier import SubwordModel, score_quality, train_classifier
from asset_triage.llm.classifier.quality import KEEP_THRESHOLD
from asset_triage.llm.credentials import REPORTED_KINDS, find_secrets
from asset_triage.llm.decontamination import find_contamination
from asset_triage.llm.expressions import text_or_empty, word_count
from asset_triage.llm.licenses import scan_licenses
from asset_triage.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    root_from_proof,
    leaf_digest,
    proof_digest,
)
from asset_triage.llm.mixing import cyclic_weights, mix_sources
from asset_triage.llm.packing import cut_documents, pack_pieces, tokenizer_path
from asset_triage.llm.quality_rules import apply_quality_rules
from asset_triage.llm.simhash import group_near_duplicates
from asset_triage.llm.vector_codes import compress_vectors
from asset_triage.llm.warc import write_archive
from asset_triage.llm.winnowing import (
    serialize_fingerprint_sql,
    jaccard_similarity_sql,
    winnow,
)
from asset_triage.scaling.checkpoints import checkpoint, measure, new_scratch_path
from asset_triage.scaling.columns import evaluate_once, summarize
from asset_triage.scaling.joins import lookup_join
from asset_triage.session import ARROW_BATCH_LIMIT
from asset_triage.sources.tables import read_table

# Hold out 20% of the documents from training so the classifier can be evaluated on them.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
DOCUMENT_WORD_COUNT = word_count(text_or_empty("text"))
# Include the text to distinguish documents with null or duplicate ids.
DOCUMENT_HASH = "xxhash64(doc_id, text)"


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as `kind:start:end`, with counts and a digest of strong matches."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_secrets(
        _read_documents(spark, data_dir), kinds=REPORTED_KINDS
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ],
        f"sha2({serialize_spans('filter(spans, span -> NOT span.weak)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's quality score and keep/drop prediction for each document."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, train_quality_from_labels(docs, data_dir)).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {KEEP_THRESHOLD}D) AS predicted",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look up each URL in the index and return the matching record."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages, output_dir or new_scratch_path(spark, "archive"))
    return archive.read(archive.captures_of(pages)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a corpus-sized mix."""
    docs = _read_documents(spark, data_dir, "source")
    doc_sizes = docs.selectExpr(
        "doc_id",
        "string(source) AS source",
        f"{DOCUMENT_WORD_COUNT} AS size",
        f"{DOCUMENT_HASH} AS identity",
    )
    mix = mix_sources(
        checkpoint(doc_sizes), SOURCE_WEIGHTS, size="size", identity="identity"
    )
    # Safe to broadcast: there is one quota per pattern here, and `mix_sources` has checked the count.
    quotas = F.broadcast(mix.quotas.withColumnRenamed("source", "quota_source"))
    return mix.counted.join(quotas, F.expr("source <=> quota_source")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(
        _read_documents(spark, data_dir, "lang", "source")
    ).selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    return group_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, matched by fixed phrases alone (base) and by phrases plus templates."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with `benchmark`: matched word count, spans and benchmark items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(spans, span -> concat_ws(':', span.start, span.end)), ',') AS spans",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex code and quantization error, its label's total error, and a codebook digest."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    )
    # Wrap the label in an array to make the join null-safe.
    codes = checkpoint(
        compressed.codes.selectExpr("vec_id", "code", "error", "array(label) AS label")
    )
    label_errors = measure(summarize(codes, ["label"], label_error="sum(error)"))
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.flat)).encode()
    ).hexdigest()
    return lookup_join(codes, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def verify_copies(docs: DataFrame, **copy_columns: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its copy verifies against the root.

    Args:
        copy_columns: Maps each field that may differ in the copy to the column holding the copy's value.
    """
    is_unchanged = " AND ".join(
        f"{identifier(field)} <=> {identifier(column)}"
        for field, column in copy_columns.items()
    )
    copy_leaf = leaf_digest(
        [copy_columns.get(field, field) for field in DOCUMENT_FIELDS]
    )
    entries = build_manifest(
        docs, carry={"changed_leaf": f"if({is_unchanged or 'true'}, NULL, {copy_leaf})"}
    ).entries
    return evaluate_once(
        entries,
        folded_root=root_from_proof("coalesce(carried.changed_leaf, leaf)", "proof"),
    ).selectExpr(
        "key AS doc_id",
        "leaf",
        "subroot",
        "root",
        f"{proof_digest('proof')} AS proof_sha256",
        "folded_root",
        "folded_root = root AS verified",
    )


def compare_edits(paired_df: DataFrame) -> DataFrame:
    """Compute each document's Jaccard similarity to its edited version and, as a baseline, to the next document.

    Args:
        paired_df: Output of `winnow_with_next`, with an `edited` text column.
    """
    return winnow(paired_df, "edited", "edited_marks").selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_chars",
        "sha2(edited, 256) AS edited_sha256",
        f"{serialize_fingerprint_sql('marks')} AS fingerprint",
        f"{serialize_fingerprint_sql('edited_marks')} AS edited_fingerprint",
        f"{jaccard_similarity_sql('marks', 'edited_marks')} AS near_edited",
        f"{jaccard_similarity_sql('marks', 'next.marks')} AS near_next",
    )


def audit_conversations(
    turns: DataFrame, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from each one's segments.

    Hashing needs its input as a single value. Single-segment conversations are hashed before the
    shuffle. Only longer ones have their text collected, in one task per digest, so that text must fit
    in the task's memory.
    """
    serialized_turns = r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    segments = evaluate_once(
        format_conversations(turns, segment_chars=segment_chars),
        turns=parse_turns("formatted"),
        loss=extract_loss_text("formatted", "loss_spans"),
        is_whole="length(formatted) = total_chars",
    ).selectExpr(
        "conv_id",
        "segment",
        "is_whole",
        "total_chars",
        "expanded_tokens",
        "size(attachments) AS attachments",
        f"stack(2, 'turns', size(turns), {serialized_turns}, 'loss', length(loss), loss) AS (kind, count, text)",
    )
    metric_exprs = {
        "formatted_chars": "max(total_chars)",
        "n_attachments": "sum(attachments)",
        "expanded_tokens": "sum(expanded_tokens)",
    }
    concat_expr = "concat_ws('', sort_array(collect_list(struct(segment, text))).text)"
    digest_expr = f"if(bool_and(is_whole), {concat_expr}, sha2({concat_expr}, 256))"
    prehashed_df = segments.withColumn(
        "text", F.expr("if(is_whole, sha2(text, 256), text)")
    )
    digests = summarize(
        prehashed_df,
        ["conv_id", "kind"],
        count="sum(count)",
        digest=digest_expr,
        **metric_exprs,
    )
    return summarize(
        digests,
        ["conv_id"],
        n_turns="max(count) FILTER (WHERE kind = 'turns')",
        turns_sha256="max(digest) FILTER (WHERE kind = 'turns')",
        loss_chars="max(count) FILTER (WHERE kind = 'loss')",
        loss_sha256="max(digest) FILTER (WHERE kind = 'loss')",
        **{name: f"max({name})" for name in metric_exprs},
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set the Arrow batch limit if it is unset, for sessions not created by `build_session`."""
    for setting, value in ARROW_BATCH_LIMIT.items():
        spark.conf.set(setting, spark.conf.get(setting, value))


def train_quality_from_labels(docs: DataFrame, data_dir: str) -> SubwordModel:
    """Train the classifier on the documents listed in the `labels` table, excluding the holdout set."""
    return train_classifier(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents using the default vocabulary, replacing each piece's token ids with a checksum."""
    pieces = cut_documents(docs, tokenizer_path())
    checksummed_df = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(checksummed_df, keys=("doc_id", "piece", "ids_crc32"))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    limit_arrow_batches(spark)
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
