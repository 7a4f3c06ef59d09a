"""Predict which assets would be flagged, so that the next survey can prioritize them."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import double_literal
from asset_triage.functions.text import normalize_group_label
from asset_triage.operators.registry import ASSET_KEY, FIXTURE_LABEL, POSITION_COLUMNS
from asset_triage.operators.scoring import flag_from_counts
from asset_triage.operators.spatial.grid import Grid
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.scaling.checkpoints import SizedTable, checkpoint, measure
from asset_triage.scaling.columns import summarize
from asset_triage.scaling.joins import lookup_join
from asset_triage.scaling.parallel import run_concurrently

log = logging.getLogger(__name__)

# Lights on one circuit or street tend to fail together. These radii cover adjacent poles and the city block.
_NEIGHBOURHOOD_RADII_FT = (120.0, 400.0)
# Sum shares as integer millionths so that subtracting an asset's own share is exact, avoiding target leakage.
_SHARE_SCALE = 1_000_000
_BASE_COLUMNS = (*ASSET_KEY, "observation_count", "known_flag")
_OUTPUT_COLUMNS = (*_BASE_COLUMNS, "flag_probability")


@dataclass(frozen=True)
class FlagRisk:
    """The predicted `flag_probability` of every asset, with out-of-fold evaluation metrics.

    Attributes:
        quality: `labelled_assets`, their `flagged_share` and `mean_probability`, and `area_under_roc`,
            which is None unless the labels include both flagged and unflagged assets.
    """

    predictions: DataFrame
    quality: dict[str, float | None]


def flag_risk_model(run: SurveyRun, num_folds: int = 3) -> FlagRisk:
    """Fit a logistic regression on fixture, age and the low shares of neighbouring assets.

    Assets with enough matches provide the labels. Each fold is scored by a model trained on the
    other folds, and an asset's features exclude its own matches, so every prediction is
    out-of-fold.
    """
    count_aggs = {}
    for fold in range(num_folds):
        count_aggs[f"labels_outside_{fold}"] = (
            f"count_if(fold != {fold} AND label IS NOT NULL)"
        )
        count_aggs[f"flags_outside_{fold}"] = f"count_if(fold != {fold} AND known_flag)"
    assets = measure(_add_labels_and_folds(run, num_folds), **count_aggs)
    features = _with_features(assets.table, neutral_share=run.settings.flag_threshold)
    examples = checkpoint(features.select(*_BASE_COLUMNS, "fold", "label", "features"))

    def score_fold(fold: int) -> DataFrame:
        num_labelled = assets.metrics[f"labels_outside_{fold}"]
        num_flagged = assets.metrics[f"flags_outside_{fold}"]
        held_out = examples.filter(f"fold = {fold}")
        if num_flagged in (0, num_labelled):
            return held_out.withColumn(
                "flag_probability", F.lit((num_flagged + 1) / (num_labelled + 2))
            ).select(*_OUTPUT_COLUMNS)
        training = examples.filter(f"fold != {fold} AND label IS NOT NULL")
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training)
        return _predict(model, held_out).select(*_OUTPUT_COLUMNS)

    scored_folds = run_concurrently(
        run.raw.sparkSession, *[partial(score_fold, fold) for fold in range(num_folds)]
    )
    predictions = measure(
        reduce(DataFrame.union, scored_folds),
        labelled_assets="count(known_flag)",
        flagged_share="avg(int(known_flag))",
        mean_probability="avg(if(known_flag IS NULL, NULL, flag_probability))",
    )
    metrics = predictions.metrics | {"area_under_roc": _area_under_roc(predictions)}
    log.info("Flag risk on held-out lights: %s", metrics)
    return FlagRisk(predictions.table, metrics)


def _add_labels_and_folds(run: SurveyRun, num_folds: int) -> DataFrame:
    """Return every asset with its attributes and fold, plus its label and low share if it has enough matches."""
    is_labelled = f"observation_count >= {run.settings.min_observations}"
    share_expr = "least(greatest(low_performance_count / observation_count, 0), 1)"
    year_expr = "try_cast(regexp_extract(lastupdate, '(19|20)[0-9][0-9]', 0) AS INT)"
    return (
        run.registry.join(run.stats, "asset_index", "left")
        .withColumn(
            "flag",
            flag_from_counts(
                "observation_count", "low_performance_count", run.settings
            ),
        )
        .selectExpr(
            *ASSET_KEY,
            *POSITION_COLUMNS,
            "coalesce(observation_count, 0) AS observation_count",
            f"if({is_labelled}, flag, NULL) AS known_flag",
            "double(known_flag) AS label",
            f"if({is_labelled}, bigint({share_expr} * {_SHARE_SCALE}), NULL) AS share",
            f"pmod(xxhash64(asset_source, asset_id), {num_folds}) AS fold",
            f"{FIXTURE_LABEL} AS fixture",
            f"{normalize_group_label('life_cycle')} AS life_cycle",
            f"{year_expr} IS NULL AS undated",
            f"coalesce({year_expr} - 2000, 0) AS year",
        )
    )


def _with_features(assets: DataFrame, neutral_share: float) -> DataFrame:
    enriched = assets
    neighbour_columns = [
        f"share_within_{radius:.0f}_ft" for radius in _NEIGHBOURHOOD_RADII_FT
    ]
    for name, grid in zip(
        neighbour_columns, map(Grid, _NEIGHBOURHOOD_RADII_FT), strict=True
    ):
        # Aggregate neighbours per cell instead of joining them pairwise, so cost is independent of density.
        labelled_cells = grid.cover(
            assets.filter("share IS NOT NULL"), *POSITION_COLUMNS
        )
        cell_stats = measure(
            summarize(
                labelled_cells, ["_cell"], _shares="sum(share)", _lights="count(1)"
            )
        )
        # Add one pseudo-observation at `neutral_share` to smooth the mean when there are few neighbours.
        neighbour_sum = "coalesce(_shares, 0) - coalesce(share, 0)"
        smoothed_mean = f"({neighbour_sum} + {double_literal(neutral_share * _SHARE_SCALE)}) / (coalesce(_lights, 0) + int(share IS NULL))"
        enriched = (
            lookup_join(
                enriched.selectExpr("*", f"{grid.cell_of(*POSITION_COLUMNS)} AS _cell"),
                cell_stats,
                ["_cell"],
                "left",
            )
            .selectExpr("*", f"{smoothed_mean} / {_SHARE_SCALE} AS {name}")
            .drop("_cell", "_shares", "_lights")
        )
    hasher = FeatureHasher(
        numFeatures=512,
        inputCols=["asset_source", "fixture", "life_cycle"],
        outputCol="kinds",
    )
    assembler = VectorAssembler(
        inputCols=["kinds", "undated", "year", *neighbour_columns], outputCol="features"
    )
    return assembler.transform(hasher.transform(enriched))


def _predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Compute `flag_probability` by applying the model coefficients in SQL.

    `model.transform` serializes the training summary, and with it the session, into the tasks.
    Spark 4.1 cannot serialize a session in which an `Observation` has been used.
    """
    terms = [
        f"{double_literal(weight)} * inputs[{index}]"
        for index, weight in enumerate(model.coefficients.toArray())
        if weight
    ]
    logit = f"aggregate(array({', '.join([double_literal(model.intercept), *terms])}), 0D, (total, term) -> total + term)"
    unpacked = examples.withColumn("inputs", vector_to_array("features"))
    return unpacked.selectExpr("*", f"1 / (1 + exp(-{logit})) AS flag_probability")


def _area_under_roc(predictions: SizedTable) -> float | None:
    if predictions.metrics["flagged_share"] in (None, 0, 1):
        return None
    labelled = predictions.table.selectExpr(
        "flag_probability", "double(known_flag) AS label"
    ).dropna()
    return BinaryClassificationEvaluator(rawPredictionCol="flag_probability").evaluate(
        labelled
    )
