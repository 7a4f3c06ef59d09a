"""A fastText-style model (Joulin, Grave, Bojanowski and Mikolov, 2017) that runs on batches of texts.

Each word and each of its character n-grams is hashed to a row of an embedding table. A text is
represented by the mean of its embeddings, which a softmax layer maps to two class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asset_triage.llm.arrays import (
    concat_ranges,
    get_bytes_and_offsets,
    split_words,
    counts_to_offsets,
)

# 32-bit FNV hash constants.
_FNV_BASIS = np.uint32(2166136261)
_FNV_PRIME = np.uint32(16777619)
_CODE_POINT_BITS = 21
# Mean pooling passes only a few thousandths of the gradient to each embedding, so they need a higher learning rate.
_EMBEDDING_LR_MULTIPLIER = 300


@dataclass(frozen=True)
class Subwords:
    """Hashes words and character n-grams to bucket IDs that index the embedding table."""

    buckets: int = 2**17
    shortest: int = 2
    longest: int = 4

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bucket IDs of all `words` and the number of IDs per word."""
        # Use spaces as word boundary markers, since words cannot contain them.
        padded = pc.binary_join_element_wise("", words, "", " ")
        lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
        chars = np.frombuffer(
            get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        offsets = counts_to_offsets(lengths)
        positions = np.arange(len(chars)) - np.repeat(offsets, lengths)
        remaining_chars = np.repeat(lengths, lengths) - positions

        word_hashes = np.zeros(len(chars), np.uint32)
        char_hashes = _murmur3_finalize(
            chars ^ (positions.astype(np.uint32) << _CODE_POINT_BITS)
        )
        word_hashes[offsets] = np.add.reduceat(char_hashes, offsets, dtype=np.uint32)
        hashes = [word_hashes]
        valid_masks = [positions == 0]
        ngram_hash = _FNV_BASIS
        for size in range(1, self.longest + 1):
            ngram_hash = (ngram_hash ^ np.roll(chars, 1 - size)) * _FNV_PRIME
            if size >= self.shortest:
                hashes.append(ngram_hash)
                valid_masks.append(remaining_chars >= size)
        bucket_ids = np.stack(hashes, axis=1)[
            np.stack(valid_masks, axis=1)
        ] % np.uint32(self.buckets)
        return bucket_ids, 1 + sum(
            np.maximum(lengths - size + 1, 0)
            for size in range(self.shortest, self.longest + 1)
        )

    def of_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct bucket IDs of each text and their relative frequencies."""
        words, words_per_text = split_words(texts)
        vocabulary = words.dictionary_encode()
        bucket_ids, ids_per_word = self.of_words(vocabulary.dictionary)
        offsets = counts_to_offsets(ids_per_word)
        for word_ids in np.split(
            vocabulary.indices.to_numpy(), np.cumsum(words_per_text)[:-1]
        ):
            unique_ids, counts = np.unique(
                bucket_ids[concat_ranges(offsets[word_ids], ids_per_word[word_ids])],
                return_counts=True,
            )
            yield unique_ids, (counts / counts.sum()).astype(np.float32)


@dataclass
class SubwordModel:
    """A binary text classifier. Model size depends only on `subwords.buckets` and the embedding dimensions."""

    subwords: Subwords
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, subwords: Subwords, dimensions: int, positive_prior: float, seed: int
    ) -> SubwordModel:
        """Initialize a model that predicts `positive_prior` for every text."""
        direction = np.random.default_rng(seed).normal(size=dimensions)
        output = np.outer(direction / np.linalg.norm(direction), [-0.5, 0.5]).astype(
            np.float32
        )
        bias = np.log([1 - positive_prior, positive_prior]).astype(np.float32)
        return cls(
            subwords, np.zeros((subwords.buckets, dimensions), np.float32), output, bias
        )

    def parameters(self) -> np.ndarray:
        """Return all parameters as one flat array."""
        return np.concatenate([self.embeddings.ravel(), self.output.ravel(), self.bias])

    def with_parameters(self, flat_params: np.ndarray) -> SubwordModel:
        """Return a model of the same shape with a copy of `flat_params`, laid out as in `parameters`."""
        embeddings, output, bias = np.split(
            flat_params.astype(np.float32), [self.embeddings.size, -len(self.bias)]
        )
        return SubwordModel(
            self.subwords,
            embeddings.reshape(self.embeddings.shape),
            output.reshape(-1, 2),
            bias,
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text.

        The output layer is linear, so it is applied to the embedding table before averaging, and
        the sum for each distinct word in the batch is computed only once.
        """
        words, words_per_text = split_words(texts)
        vocabulary = words.dictionary_encode()
        bucket_ids, ids_per_word = self.subwords.of_words(vocabulary.dictionary)
        bucket_logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        word_logits = np.add.reduceat(
            bucket_logits[bucket_ids].astype(np.float64),
            counts_to_offsets(ids_per_word),
        )
        word_ids = vocabulary.indices.to_numpy()
        offsets = counts_to_offsets(words_per_text)
        mean = np.add.reduceat(word_logits[word_ids], offsets) / np.add.reduceat(
            ids_per_word[word_ids], offsets
        )
        return pa.array(
            _softmax(np.stack([np.zeros_like(mean), mean], axis=1) + self.bias)[:, 1]
        )

    def learn(
        self, texts: pa.Array, labels: Sequence[int], rate: float, passes: int
    ) -> None:
        """Train in place with SGD on the cross-entropy loss, taking one step per text in each pass."""
        examples = list(zip(self.subwords.of_texts(texts), labels, strict=True))
        for (bucket_ids, weights), label in examples * passes:
            vectors = self.embeddings.take(bucket_ids, axis=0)
            mean = weights @ vectors
            error = _softmax(mean @ self.output + self.bias)
            error[label] -= 1
            self.embeddings[bucket_ids] = vectors - np.outer(
                weights, _EMBEDDING_LR_MULTIPLIER * rate * (self.output @ error)
            )
            self.output -= rate * np.outer(mean, error)
            self.bias -= rate * error


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _murmur3_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finalizer so every input bit affects all 32 output bits."""
    values = (values ^ (values >> 16)) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> 13)) * np.uint32(0xC2B2AE35)
    return values ^ (values >> 16)
