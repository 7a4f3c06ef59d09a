"""Train the subword model on labelled documents, and score or filter a corpus with it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import identifier
from asset_triage.llm.arrays import map_texts, iter_text_slices
from asset_triage.llm.classifier.model import SubwordModel, Subwords
from asset_triage.llm.expressions import valid_utf8_or_empty
from asset_triage.scaling.checkpoints import checkpoint, measure
from asset_triage.scaling.columns import summarize

KEEP_THRESHOLD = 0.3
_MODEL_CHUNKS = 256


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled documents to train on. Larger inputs are sampled using `seed`.
        examples_per_shard: Approximate shard size. Shards are trained in parallel in separate tasks.
        epochs: Number of rounds of averaging the shard models. The learning rate decays linearly each round.
        steps_per_epoch: Approximate SGD steps per task per epoch. Determines the number of passes over a shard.
    """

    max_examples: int = 12_000
    examples_per_shard: int = 1_000
    epochs: int = 2
    steps_per_epoch: int = 1_400
    rate: float = 0.05
    dimensions: int = 8
    subwords: Subwords = Subwords()
    seed: int = 0


DEFAULT_TRAINING = Training()


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    key: str = "doc_id",
    training: Training = DEFAULT_TRAINING,
) -> SubwordModel:
    """Train a binary classifier for `label` using only the full text. The result is independent of partitioning.

    Labels other than 0 and 1, null keys and labels without a matching document are ignored. Rows are
    deduplicated. A key with both labels produces two examples, and a key with several texts uses the
    one that sorts first. Null text is treated as empty. With no examples, every text scores 0.5.
    """
    texts = docs.selectExpr(
        f"{identifier(key)} AS key", f"{valid_utf8_or_empty(text)} AS text"
    )
    parsed_labels = labels.selectExpr(
        f"{identifier(key)} AS key", f"try_cast({identifier(label)} AS double) AS label"
    )
    valid_labels = (
        parsed_labels.filter("label IN (0, 1)")
        .distinct()
        .join(texts.select("key").distinct(), "key", "semi")
    )
    hashed_labels = valid_labels.selectExpr(
        "key", "int(label) AS label", f"xxhash64(key, label, {training.seed}) AS draw"
    )
    sample = measure(
        hashed_labels.orderBy("draw", "key").limit(training.max_examples),
        good="coalesce(sum(label), 0)",
    )

    positive_prior = (sample.metrics["good"] + 1) / (sample.rows + 2)
    model = SubwordModel.untrained(
        training.subwords, training.dimensions, positive_prior, training.seed
    )
    if not sample.rows:
        return model

    num_shards = math.ceil(sample.rows / training.examples_per_shard)
    examples = summarize(
        texts.join(F.broadcast(sample.table), "key"),
        ["key", "label", "draw"],
        text="min(text)",
    )
    shards = examples.repartitionById(
        num_shards, F.expr(f"int(pmod(draw, {num_shards}))")
    )
    shards = checkpoint(
        shards.sortWithinPartitions("draw", "key").select("text", "label")
    )
    passes = max(round(training.steps_per_epoch * num_shards / sample.rows), 1)
    for epoch in range(training.epochs):
        model = _train_and_average(
            shards, model, training.rate * (1 - epoch / training.epochs), passes
        )
    return model


def score_quality(
    docs: DataFrame, model: SubwordModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add or replace the `output` column with the probability of label 1, without a shuffle.

    Texts are never truncated. Null, empty and blank texts are all scored as a single empty word.
    Identical texts get identical scores, duplicate rows are preserved, and empty input produces empty output.
    """
    return docs.withColumn(output, _score(docs, model, text))


def drop_low_quality(
    docs: DataFrame,
    model: SubwordModel,
    text: str = "text",
    min_score: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return docs.filter(_score(docs, model, text) >= min_score)


def _score(docs: DataFrame, model: SubwordModel, text: str) -> Column:
    model_broadcast = _broadcast_model(docs, model)
    return map_texts(
        text, "double", lambda: cloudpickle.loads(model_broadcast.value).scores
    )


def _broadcast_model(df: DataFrame, model: SubwordModel) -> Broadcast:
    """Broadcast the model using cloudpickle, since a plain broadcast would not include its code."""
    return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))


def _train_and_average(
    shards: DataFrame, model: SubwordModel, rate: float, passes: int
) -> SubwordModel:
    """Train a copy of `model` on each shard and average the parameters, weighted by example count.

    Executors average the parameters in chunks, so the driver collects only one model.
    """
    model_broadcast = _broadcast_model(shards, model)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = cloudpickle.loads(model_broadcast.value)
        num_examples = 0
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                local_model.learn(
                    batch["text"][row_slice].cast(pa.string()),
                    batch["label"][row_slice].to_pylist(),
                    rate,
                    passes,
                )
            num_examples += len(batch)
        if num_examples:
            chunks = [
                chunk.tobytes()
                for chunk in np.array_split(local_model.parameters(), _MODEL_CHUNKS)
            ]
            yield pa.record_batch(
                {
                    "part": np.arange(_MODEL_CHUNKS),
                    "examples": [num_examples] * _MODEL_CHUNKS,
                    "values": chunks,
                }
            )

    def average_chunk(group: pa.Table) -> pa.Table:
        weighted = [
            row["examples"] * np.frombuffer(row["values"], np.float32)
            for row in group.to_pylist()
        ]
        # Sort so the floating-point sum does not depend on the order in which shards arrive.
        mean = np.sort(weighted, axis=0).sum(axis=0) / sum(
            group["examples"].to_pylist()
        )
        return pa.table({"part": group["part"][:1], "values": [mean.tobytes()]})

    shard_params = shards.mapInArrow(
        train_shard, "part bigint, examples bigint, values binary"
    )
    chunks = sorted(
        shard_params.groupBy("part")
        .applyInArrow(average_chunk, "part bigint, values binary")
        .collect()
    )
    model_broadcast.destroy()
    return model.with_parameters(
        np.frombuffer(b"".join(values for _, values in chunks), np.float32)
    )
