"""From a raw corpus to a plan of training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels` tables.
All stages except the last preserve their input columns, regardless of name. Null text is treated as
empty, other nulls pass through, and empty input produces empty output. Text is never truncated.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from asset_triage.errors import InputError
from asset_triage.llm.classifier import drop_low_quality
from asset_triage.llm.credentials import redact_secrets
from asset_triage.llm.mixing import mix_sources
from asset_triage.llm.queries import (
    DOCUMENT_HASH,
    DOCUMENT_WORD_COUNT,
    SOURCE_WEIGHTS,
    train_quality_from_labels,
    limit_arrow_batches,
    packing_plan,
)
from asset_triage.llm.simhash import drop_near_duplicates
from asset_triage.scaling.checkpoints import new_scratch_path
from asset_triage.session import build_session
from asset_triage.sinks.files import Folder
from asset_triage.sources.tables import read_table

_INPUT = "_input"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the classifier on the labelled documents, then drop documents it scores as low quality.

    Empty and very long texts are scored normally, and duplicate rows get the same score.
    """
    limit_arrow_batches(spark)
    return drop_low_quality(docs, train_quality_from_labels(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of SimHash near-duplicates.

    Blank texts form one group. For exact duplicates and ties on ID, only one row is kept.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute the character count of redacted documents. No rows are dropped."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each zero to three times.

    Duplicate rows count separately. A document over twice its source's target size is dropped,
    because omitting it is closer to the target than including it.
    """
    return mix_sources(
        docs, SOURCE_WEIGHTS, size=DOCUMENT_WORD_COUNT, identity=DOCUMENT_HASH
    ).repeated


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. Upsampled documents are packed once per copy.

    Empty text counts as one token, and text longer than a sequence is split into chunks.
    """
    limit_arrow_batches(spark)
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, materializing each to `<output_dir>/<name>` as input to the next.

    Stage outputs are committed atomically, and a rerun resumes after the last completed stage.
    Use a new `output_dir` if the input tables have changed.

    Args:
        output_dir: A directory shared by all executors. Defaults to a new one under `spark.checkpoint.dir`.

    Raises:
        InputError: `output_dir` contains stage outputs from a different input directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    root = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    source_uri = Folder(spark, sf_dir).uri()
    if not root.exists(_INPUT) and not any(root.exists(name) for name, _ in STAGES):
        root.create(_INPUT, source_uri)
    if not root.exists(_INPUT) or root.read(_INPUT) != source_uri:
        raise InputError(f"{root.path()} was not made from {sf_dir}")

    for name, stage in STAGES:
        if not root.exists(name):
            staging_dir = f"{name}.{uuid.uuid4().hex}.unfinished"
            stage(spark, docs, sf_dir).write.parquet(root.path(staging_dir))
            root.move(staging_dir, name)
        docs = spark.read.parquet(root.path(name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        metavar="PATH",
        help="the folder that holds the tables",
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        metavar="PATH",
        help="the folder to write the stages to",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run(spark, args.data_dir, args.output_dir)
    except InputError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    for name, _ in STAGES:
        print(
            f"{name:24}{spark.read.parquet(f'{args.output_dir}/{name}').count():>16,} rows"
        )


if __name__ == "__main__":
    main()
