"""Compress vectors to short codes with product quantisation, trained on ball trees of their subvectors."""

from asset_triage.llm.vector_codes.codebooks import CompressedVectors, compress_vectors
from asset_triage.llm.vector_codes.stored import (
    add_vectors,
    publish_codes,
    published_codes,
)

__all__ = [
    "CompressedVectors",
    "add_vectors",
    "compress_vectors",
    "publish_codes",
    "published_codes",
]
