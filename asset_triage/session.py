"""Spark session setup for the CLI and tests. The library itself runs on any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Several copies of each Arrow batch are held off-heap, so batches of long strings must stay small.
ARROW_BATCH_LIMIT = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}

_DEFAULT_CONFIG = {
    **ARROW_BATCH_LIMIT,
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Lets Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Readings compress well and are costly to parse, so even a file of a few MB is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # One report run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets identical stages of different plans share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Otherwise closure cleaning reads the operator's class from its JAR for every stage that Spark plans.
    "spark.sql.execution.usePartitionEvaluator": "true",
    # Each streaming query runs in a cloned session. With its own class loader, it would recompile all code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing each column's call site takes several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("asset-triage").config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
