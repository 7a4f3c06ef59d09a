"""Encode text as token IDs using a `tokenizers` vocabulary file."""

from __future__ import annotations

import codecs
import os
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from asset_triage.llm.arrays import map_texts, get_bytes_and_offsets

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_REPLACEMENTS = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_BYTE_TO_UNICODE = "".join(map(chr, range(256))).translate(_BYTE_REPLACEMENTS)


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Return the path to a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def token_ids(spark: SparkSession, vocabulary_file: str, text: str = "text") -> Column:
    """Tokenize a text column, without truncation, into IDs packed as little-endian 32-bit integers.

    Null and empty texts produce no IDs, and no special tokens are added. The vocabulary file is read on
    the driver and broadcast to the executors.
    """
    tokenizer_json = spark.sparkContext.broadcast(
        Path(vocabulary_file).read_text(encoding="utf-8")
    )
    return map_texts(
        text, "binary", lambda: _CachingWordEncoder(tokenizer_json.value).encode
    )


class _CachingWordEncoder:
    """Produces the same IDs as the tokenizer, but caches them per word to avoid repeated tokenization.

    When a space or newline directly precedes non-whitespace, a byte-level tokenizer always splits before
    the space or on both sides of the newline. It also splits before punctuation that follows a letter.
    Texts are split into words at these boundaries. For other tokenizer types, texts are not split.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}

        self._by_words = _splits_into_words(self._tokenizer)
        byte_values = np.arange(256)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._starts_word = (byte_values > ord(" ")) & self._by_words
        self._ends_word = self._starts_word & ~np.isin(
            byte_values, list(added_token_chars.encode())
        )
        # An added token terminates the preceding whitespace run, which changes how that run is split.
        self._starts_word[[*_UNICODE_SPACE_LEAD_BYTES, ord("<")]] = False
        self._is_letter = np.array([bytes([byte]).isalpha() for byte in byte_values])

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids, word_id_offsets = get_bytes_and_offsets(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        text_id_offsets = word_id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, pa.py_buffer(text_id_offsets), pa.py_buffer(ids)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        # In ASCII, whitespace and common punctuation all precede the digits.
        positions = np.flatnonzero(data[:-1] < ord("0"))
        delimiters = data[positions]
        before_word = (
            ~is_boundary[positions + 1] & self._starts_word[data[positions + 1]]
        )
        is_newline = before_word & (delimiters == ord("\n"))
        is_punctuation = (
            self._ends_word[delimiters] & self._is_letter[data[positions - 1]]
        )
        is_boundary[
            positions[
                before_word & (delimiters == ord(" ")) | is_newline | is_punctuation
            ]
        ] = True
        is_boundary[positions[is_newline] + 1] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_miss = cached_ids.is_null()
        misses = keys[is_miss.to_numpy(zero_copy_only=False)].tolist()
        is_latin = pc.match_substring_regex(
            words.filter(is_miss), _LATIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        new_ids = list(
            map(self._tokenize, misses, (is_latin & self._by_words).tolist())
        )
        # Frequent words appear early, so the cache needs no eviction once it is full.
        if len(self._known) < _MAX_CACHED_WORDS:
            self._known.update(
                pair
                for pair in zip(misses, new_ids, strict=True)
                if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return pc.replace_with_mask(cached_ids, is_miss, pa.array(new_ids, pa.binary()))

    def _tokenize(self, word: bytes, is_pretokenized: bool) -> bytes:
        if is_pretokenized:
            # The word needs no further splitting, so skip the pre-tokenizer and apply the merges directly.
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode_batch_fast(
                [word.decode()], add_special_tokens=False
            )[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            re.fullmatch(r"<\S+>", t.content)
            and not (t.lstrip or t.rstrip or t.single_word)
            for t in added_tokens
        )
    )
