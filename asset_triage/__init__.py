"""Spark pipelines that prioritize street light maintenance from mobile light surveys."""

from asset_triage.errors import InputError
from asset_triage.layers import PRIVATE_LIGHTS, ROADWAY_LIGHTS, STREETLIGHTS, Layer
from asset_triage.operators.matching import Matcher
from asset_triage.operators.registry import asset_registry
from asset_triage.plans.counter_table import CounterTable
from asset_triage.plans.report_run import (
    publish_reports,
    published_reports,
    run_from_folders,
)
from asset_triage.plans.survey_archive import SurveyArchive
from asset_triage.plans.survey_run import SurveyRun
from asset_triage.settings import Settings, UpstreamProfile

__all__ = [
    "PRIVATE_LIGHTS",
    "ROADWAY_LIGHTS",
    "STREETLIGHTS",
    "CounterTable",
    "InputError",
    "Layer",
    "Matcher",
    "Settings",
    "SurveyArchive",
    "SurveyRun",
    "UpstreamProfile",
    "asset_registry",
    "publish_reports",
    "published_reports",
    "run_from_folders",
]
