"""A supervised quality classifier based on averaged subword embeddings."""

from asset_triage.llm.classifier.model import SubwordModel, Subwords
from asset_triage.llm.classifier.quality import (
    Training,
    drop_low_quality,
    score_quality,
    train_classifier,
)

__all__ = [
    "SubwordModel",
    "Subwords",
    "Training",
    "drop_low_quality",
    "score_quality",
    "train_classifier",
]
