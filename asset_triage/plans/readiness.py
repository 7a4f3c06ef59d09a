"""Preflight validation of a whole upload, so that no ranking is published with an inventory missing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.errors import InputError
from asset_triage.layers import PUBLIC_LAYERS
from asset_triage.operators.matching import Matcher
from asset_triage.operators.registry import INPUT_ORDER, get_valid_assets
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.ordering import number_rows
from asset_triage.settings import DEFAULT_SETTINGS, Settings
from asset_triage.sources.file_scan import OK, FileScan
from asset_triage.sources.workbooks import workbook_layers

READINGS_INPUT = "readings"
INPUT_NAMES = (READINGS_INPUT, *(layer.source for layer in PUBLIC_LAYERS))

_COUNT_COLUMNS = (
    "offered_files",
    "refused_files",
    "raw_rows",
    "usable_rows",
    "matched_rows",
)
_STATUS = f"""CASE WHEN offered_files = refused_files THEN 'no_usable_file'
                   WHEN usable_rows = 0 THEN 'no_usable_row'
                   WHEN matched_rows = 0 THEN 'no_match'
                   ELSE '{OK}' END"""
_BLOCKS_RUN = (
    f"status = 'no_usable_file' OR input_name = '{READINGS_INPUT}' AND status != '{OK}'"
)


def check_readiness(
    readings: FileScan, workbooks: FileScan, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per input in `INPUT_NAMES` with its file and row counts, `status` and `run_allowed`.

    A run is allowed if at least one reading matches and each inventory has a usable file. For an inventory,
    usable rows are its lights in the registry, and matched rows are those with a matching reading.
    """
    registry = number_rows(
        get_valid_assets(workbook_layers(workbooks.rows)), INPUT_ORDER, "asset_index"
    ).table
    outcomes = Matcher(registry, settings.max_distance_ft).outcomes(readings.rows)
    asset_counts = checkpoint(
        summarize(
            outcomes,
            ["asset_index"],
            raw_rows="count(1)",
            usable_rows="count_if(eligible)",
        )
    )

    file_exprs = (
        "input_name",
        "1L AS offered_files",
        f"bigint(status != '{OK}') AS refused_files",
    )
    input_name_expr = "asset_source AS input_name"
    partial_counts = registry.sparkSession.sql(
        f"SELECT explode(array{INPUT_NAMES}) AS input_name"
    )
    for df in (
        readings.files.selectExpr(*file_exprs),
        workbooks.files.selectExpr(*file_exprs).filter(
            f"input_name IN {INPUT_NAMES[1:]}"
        ),
        asset_counts.selectExpr(
            f"'{READINGS_INPUT}' AS input_name",
            "*",
            "if(asset_index IS NULL, 0, raw_rows) AS matched_rows",
        ),
        workbooks.rows.selectExpr(input_name_expr, "1L AS raw_rows"),
        registry.selectExpr(input_name_expr, "1L AS usable_rows"),
        registry.join(asset_counts, "asset_index", "semi").selectExpr(
            input_name_expr, "1L AS matched_rows"
        ),
    ):
        partial_counts = partial_counts.unionByName(df, allowMissingColumns=True)
    totals = summarize(
        partial_counts,
        ["input_name"],
        **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS},
    )
    statuses = measure(
        totals.selectExpr("*", f"{_STATUS} AS status"),
        blocked=f"bool_or({_BLOCKS_RUN})",
    )
    return statuses.table.selectExpr(
        "*", f"{not statuses.metrics['blocked']} AS run_allowed"
    )


def has_usable_files(readings: FileScan, workbooks: FileScan) -> bool:
    """Return whether each input has a usable file. Unlike `check_readiness`, this reads no survey rows."""
    usable_layer_count = (
        workbooks.files.filter(f"status = '{OK}'")
        .select("input_name")
        .distinct()
        .count()
    )
    return (
        usable_layer_count == len(PUBLIC_LAYERS)
        and not readings.files.filter(f"status = '{OK}'").isEmpty()
    )


def build_readiness_error(
    readings: FileScan, workbooks: FileScan, settings: Settings = DEFAULT_SETTINGS
) -> InputError:
    """Build the error for an upload that is not ready, listing each unusable input and its status."""
    unusable_inputs = sorted(
        check_readiness(readings, workbooks, settings)
        .filter(f"status != '{OK}'")
        .collect()
    )
    return InputError(
        "The upload is not ready: "
        + ", ".join(f"{row.input_name} ({row.status})" for row in unusable_inputs)
    )
