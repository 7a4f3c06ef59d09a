"""Read survey CSV files from a folder in parallel splits, supporting files and quoted fields of any size.

A task cannot know whether its split starts inside a quoted field. A first pass therefore summarizes
each split for both cases, and each file's summaries are chained to resolve the field and record in
which every split starts. Each task then extracts its own records. Only records that cross a split
boundary are shuffled, and only their lines that contain a selected field. Nothing is copied to disk.

Spark decompresses gzip, bzip2 and Zstandard natively. A ZIP, tar or XZ file is a single split: a task
loads its raw bytes (Spark's limit is 2 GB) and streams the text from them. If a non-splittable file
holds much of the survey, its task only extracts the records, and parsing is distributed across all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from asset_triage.functions.sql import string
from asset_triage.scaling.checkpoints import SizedTable, checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import (
    fits_broadcast,
    lookup_join,
    get_shuffle_partitions,
)
from asset_triage.scaling.ordering import number_rows
from asset_triage.sources import csv_splits, unpacking
from asset_triage.sources.csv_splits import OUTSIDE_QUOTES
from asset_triage.sources.damaged_files import run_skipping_corrupt_files
from asset_triage.sources.file_scan import (
    OK,
    FileScan,
    file_paths,
    list_files,
    literal_path,
    normalize_uri,
)
from asset_triage.sources.reading_files import BLOCK_RECORDS
from asset_triage.sources.survey_csv import (
    parse_fields,
    get_column_headers,
    commas_before_open_field,
    validate_headers,
)

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_splits)
cloudpickle.register_pickle_by_value(unpacking)

# Below this line count, parsing a split is faster than shuffling it.
HEAVY_SPLIT_LINES = 500_000

_SPLIT_KEY = ["file_path", "split"]
_HAS_PARTIAL_RECORD = "array_size(place.torn) > 0"


def scan_readings(
    spark: SparkSession,
    path: str | list[str],
    listing: DataFrame | None = None,
    detailed: bool = False,
) -> FileScan:
    """Read files, or folders recursively, with the same output as `scan_reading_files`.

    The text is read eagerly once to validate the files and resolve quote state, then again whenever the
    rows are used. Files with records that cross a split boundary are read once more for those splits.
    A compressed file or archive is `unreadable` and yields no rows unless it is intact and holds exactly one file.

    Args:
        listing: The output of `list_files`, if the caller has already assigned file IDs.
        detailed: Include the additional columns described in `parse_fields`.
    """
    # Spark sizes splits by core count, which changes as executors are added or removed.
    min_partitions = (
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    text = _read_text(spark, path, minPartitionNum=min_partitions)
    lines, splits_df = run_skipping_corrupt_files(text, _run_first_pass)
    files_df = checkpoint(
        _validate_files(list_files(text) if listing is None else listing, splits_df)
    )
    valid_files_df = files_df.where(f"status = '{OK}'").select(
        "file_path", "file_id", "layout"
    )

    field_indices_sql = ", ".join(
        f"layout.{column}" for column in get_column_headers(detailed)
    )
    plan_sql = f"struct(file_id, split, open_field, records, plain_lines, torn, array({field_indices_sql}) AS wanted) AS place"
    # Collecting a subset of the file paths is safe because Spark already keeps all of them in memory.
    plans = measure(
        splits_df.join(valid_files_df, "file_path").selectExpr(
            *_SPLIT_KEY, "split_bytes", "filled_lines", plan_sql
        ),
        lines="coalesce(sum(filled_lines), 0)",
        heaviest="coalesce(max(filled_lines), 0)",
        torn_files=f"collect_set(if({_HAS_PARTIAL_RECORD}, file_path, NULL))",
        split_bytes=f"max(if({_HAS_PARTIAL_RECORD}, split_bytes, NULL))",
    )
    records = (
        _extract_records(lines, plans)
        .where("NOT is_torn")
        .selectExpr("file_id", "record_no", "string(record) AS record")
    )
    if plans.metrics["torn_files"]:
        records = records.union(_merge_partial_records(spark, plans))

    strip_cr_sql = r"if(endswith(record, '\r'), left(record, length(record) - 1), record) AS record"
    body_df = records.where("record_no > 0").selectExpr(
        "file_id", "record_no", strip_cr_sql
    )
    with_layout_df = lookup_join(
        _repartition_if_skewed(body_df, plans),
        measure(valid_files_df.drop("file_path")),
        ["file_id"],
    )
    return FileScan(parse_fields(with_layout_df, detailed), files_df)


def scan_new_files(
    spark: SparkSession,
    folder: str,
    known: DataFrame | None,
    first_id: int,
    files_at_once: int,
    detailed: bool = False,
) -> Iterator[FileScan]:
    """Scan files under `folder` whose `path` is not in `known`, in batches of `files_at_once`, with IDs in path order."""
    listing_df = file_paths(spark.read.text(folder, recursiveFileLookup=True))
    new_files = number_rows(
        listing_df.join(known, "path", "anti") if known else listing_df,
        ["path"],
        "file_id",
        first_id,
    )
    for batch_start in range(first_id, first_id + new_files.rows, files_at_once):
        batch_df = new_files.table.where(
            f"file_id >= {batch_start} AND file_id < {batch_start + files_at_once}"
        )
        yield scan_readings(
            spark,
            [literal_path(row.path) for row in batch_df.collect()],
            batch_df,
            detailed,
        )


def _read_text(
    spark: SparkSession, path: str | list[str], **file_settings: object
) -> DataFrame:
    """Read text files in an isolated session so split settings stay fixed across passes."""
    isolated_session = spark.newSession()
    overrides = {
        f"spark.sql.files.{name}": str(value) for name, value in file_settings.items()
    }
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    return isolated_session.read.option("ignoreCorruptFiles", False).text(
        path, lineSep="\n", recursiveFileLookup=True
    )


def _run_first_pass(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a scan's lines and its checkpointed split plans."""
    lines = _select_lines_with_archives(text)
    return lines, checkpoint(_plan_splits(lines))


def _repartition_if_skewed(records: DataFrame, plans: SizedTable) -> DataFrame:
    """Repartition records by block if a split exceeds both `HEAVY_SPLIT_LINES` and twice the mean lines per core."""
    spark = records.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if plans.metrics["heaviest"] <= max(
        HEAVY_SPLIT_LINES, 2 * plans.metrics["lines"] / cores
    ):
        return records
    block_id = F.expr(f"record_no DIV {BLOCK_RECORDS}")
    return records.repartition(
        max(cores, get_shuffle_partitions(spark)), "file_id", block_id
    )


def _select_lines_with_archives(text: DataFrame) -> DataFrame:
    """Apply `_select_lines` to a scan, replacing the raw bytes of archives with their extracted lines."""
    archive_paths = [
        literal_path(uri)
        for uri in text.inputFiles()
        if re.search(unpacking.ARCHIVE_PATTERN, uri)
    ]
    if not archive_paths:
        return _select_lines(text)
    archives_df = (
        text.sparkSession.read.format("binaryFile")
        .load(archive_paths)
        .select("_metadata.file_path", "content")
    )
    blocks_df = archives_df.mapInArrow(
        unpacking.unpack_lines, from_arrow_schema(unpacking.LINES_SCHEMA)
    )
    # Set the sign bit so archive lines do not interleave with the others when sorted by line ID.
    extracted_df = blocks_df.selectExpr(
        "file_path", "explode(lines) AS line"
    ).selectExpr(
        "file_path",
        "0L",
        "0L",
        "monotonically_increasing_id() | shiftleft(1L, 63)",
        "string(line)",
    )
    return _select_lines(
        text.where(f"_metadata.file_path NOT RLIKE {string(unpacking.ARCHIVE_PATTERN)}")
    ).union(extracted_df)


def _select_lines(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length AS split_bytes",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
    )


def _add_quote_state(lines: DataFrame, place: str) -> DataFrame:
    """Add each line's quote state transitions, as input for the `csv_splits` task functions."""

    def build_transition_sql(line_sql: str, no_quote_default: int) -> str:
        return f"""if(contains(line, '"'), coalesce({commas_before_open_field(line_sql)}, {OUTSIDE_QUOTES}), {no_quote_default})"""

    quote_prefixed_sql = """'"' || line"""
    return lines.selectExpr(
        f"{place} AS place",
        "binary(line) AS line",
        r"line NOT IN ('', '\r') AS is_filled",
        f"{build_transition_sql('line', OUTSIDE_QUOTES)} AS from_outside",
        f"{build_transition_sql(quote_prefixed_sql, 0)} AS from_inside",
    )


def _plan_splits(lines: DataFrame) -> DataFrame:
    quote_state_df = _add_quote_state(lines, "struct(file_path, split, split_bytes)")
    summaries_df = quote_state_df.mapInArrow(
        csv_splits.summarize_splits, from_arrow_schema(csv_splits.SPLIT_SUMMARY_SCHEMA)
    )
    sorted_df = summaries_df.repartition("file_path").sortWithinPartitions(*_SPLIT_KEY)
    return sorted_df.mapInArrow(
        csv_splits.chain_splits, from_arrow_schema(csv_splits.PLAN_SCHEMA)
    )


def _validate_files(listing: DataFrame, splits_df: DataFrame) -> DataFrame:
    file_summaries_df = summarize(
        splits_df,
        [f"{normalize_uri('file_path')} AS path", "file_path"],
        head="max(string(head))",
        filled_lines="sum(filled_lines)",
    )
    files_df = listing.join(file_summaries_df, "path", "left").selectExpr(
        "*", "file_path IS NOT NULL AS readable"
    )
    return validate_headers(files_df, has_rows="filled_lines > 1")


def _extract_records(lines: DataFrame, plans: SizedTable) -> DataFrame:
    """Extract complete and partial records from the splits that have a plan."""
    lines = lookup_join(lines, plans, _SPLIT_KEY)
    if not fits_broadcast(plans):
        # The shuffle keeps a split's lines in one partition but does not preserve their order.
        lines = lines.sortWithinPartitions("line_id")
    return _add_quote_state(lines, "place").mapInArrow(
        csv_splits.cut_records, from_arrow_schema(csv_splits.RECORD_SCHEMA)
    )


def _merge_partial_records(spark: SparkSession, plans: SizedTable) -> DataFrame:
    """Reassemble records that cross split boundaries. There is at most one per boundary."""
    # Reading fewer files would produce smaller splits unless the open cost equals the split size.
    split_bytes = plans.metrics["split_bytes"]
    paths = list(map(literal_path, plans.metrics["torn_files"]))
    text = _read_text(
        spark, paths, maxPartitionBytes=split_bytes, openCostInBytes=split_bytes
    )
    partial_records_df = _extract_records(
        _select_lines(text),
        replace(plans, table=plans.table.where(_HAS_PARTIAL_RECORD)),
    ).where("is_torn")
    sorted_parts_sql = (
        "sort_array(collect_list(struct(split, string(record) AS part))).part"
    )
    return summarize(
        partial_records_df,
        ["file_id", "record_no"],
        record=rf"concat_ws('\n', {sorted_parts_sql})",
    )
