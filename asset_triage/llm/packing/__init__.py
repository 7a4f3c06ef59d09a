"""Tokenize documents and pack them into training sequences with as little padding as possible."""

from asset_triage.llm.packing.sequences import (
    assemble_sequences,
    cut_documents,
    pack_pieces,
)
from asset_triage.llm.packing.tokens import token_ids, tokenizer_path

__all__ = [
    "assemble_sequences",
    "cut_documents",
    "pack_pieces",
    "token_ids",
    "tokenizer_path",
]
