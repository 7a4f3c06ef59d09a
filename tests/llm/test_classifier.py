import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from asset_triage.llm import queries
from asset_triage.llm.classifier import (
    Training,
    drop_low_quality,
    score_quality,
    train_classifier,
)
from asset_triage.llm.classifier.model import SubwordModel, Subwords
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    read_input_rows,
    make_low_quality_text,
    make_numbered_documents,
    make_prose,
    with_clashing_columns,
    split_words,
    write_tables,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
ROWS = make_numbered_documents(
    make_prose(n, 40) if n % 3 else make_low_quality_text(n, 40) for n in range(90)
)
LABEL_ROWS = [(n, int(n % 3 > 0)) for n in range(90)]
SHARDED_TRAINING = Training(max_examples=60, examples_per_shard=20)


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(
        make_documents_df(spark, ROWS),
        make_df(spark, LABEL_ROWS, LABEL_SCHEMA),
        training=SHARDED_TRAINING,
    )


def reference_embedding_rows(text, num_buckets):
    """Return the embedding index of each space-padded word and each of its character n-grams (n = 2 to 4)."""

    def fmix32(value):
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            value = (value ^ value >> shift) * factor % 2**32
        return value

    def fnv1a(ngram):
        value = 2166136261
        for char in ngram:
            value = (value ^ ord(char)) * 16777619 % 2**32
        return value

    hashes = []
    for word in (f" {word} " for word in split_words(text) or [""]):
        hashes.append(
            sum(
                fmix32((ord(char) ^ pos << 21) % 2**32) for pos, char in enumerate(word)
            )
            % 2**32
        )
        hashes += [
            fnv1a(word[start : start + size])
            for size in (2, 3, 4)
            for start in range(len(word) - size + 1)
        ]
    return [value % num_buckets for value in hashes]


def test_word_and_ngram_hashes_match_reference():
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, make_prose(1, 50))]
    for text, (indices, weights) in zip(
        texts, Subwords(1009).of_texts(pa.array(texts)), strict=True
    ):
        expected = Counter(reference_embedding_rows(text, 1009))
        assert indices.tolist() == sorted(expected)
        assert weights == pytest.approx(
            [expected[index] / expected.total() for index in indices]
        )


def test_sgd_step_matches_numerical_gradient():
    def compute_loss(params):
        embeddings = params[:93].reshape(31, 3)
        output_weights = params[93:99].reshape(3, 2)
        bias = params[99:]
        logits = (
            embeddings[reference_embedding_rows("a lamp", 31)].mean(axis=0)
            @ output_weights
            + bias
        )
        return np.logaddexp(*logits) - logits[1]

    initial_params = np.random.default_rng(0).normal(size=101)
    model = SubwordModel.untrained(Subwords(31), 3, 0.5, seed=0).with_parameters(
        initial_params
    )
    model.learn(pa.array(["a lamp"]), [1], rate=0.01, passes=1)
    gradient = np.array(
        [
            (
                compute_loss(initial_params + delta)
                - compute_loss(initial_params - delta)
            )
            / 2e-5
            for delta in 1e-5 * np.eye(101)
        ]
    )
    learning_rates = np.repeat([3, 0.01], [93, 8])
    assert initial_params - model.parameters() == pytest.approx(
        learning_rates * gradient, abs=1e-6
    )


def test_held_out_accuracy_exceeds_threshold(spark, data_dir):
    labels = {doc_id: label for doc_id, label, _ in read_input_rows(data_dir, "labels")}
    rows = queries.quality_scores(spark, data_dir).collect()
    assert len(rows) == len(read_input_rows(data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.92
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path_factory):
    flipped_labels = [
        (n, label ^ (zlib.crc32(b"%d" % n) % 5 == 0)) for n, label in LABEL_ROWS
    ]
    label_dirs = [
        write_tables(
            spark, tmp_path_factory.mktemp("labels"), labels=(rows, LABEL_SCHEMA)
        )
        for rows in (LABEL_ROWS, flipped_labels)
    ]
    assert flipped_labels != LABEL_ROWS
    assert np.array_equal(
        *[
            queries.train_quality_from_labels(
                make_documents_df(spark, ROWS), label_dir
            ).parameters()
            for label_dir in label_dirs
        ]
    )


def test_training_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, model
):
    docs = with_clashing_columns(
        make_documents_df(spark, [*ROWS[::-1], *ROWS, make_document(None, "x")])
    ).repartition(5)
    labels = make_df(
        spark,
        [*LABEL_ROWS, *LABEL_ROWS, (None, 1), (1, None), (2, 7), (999, 0)],
        LABEL_SCHEMA,
    )
    assert np.array_equal(
        train_classifier(docs, labels, training=SHARDED_TRAINING).parameters(),
        model.parameters(),
    )


def test_scores_match_softmax_of_mean_embedding(spark, model):
    texts = [*EDGE_CASE_TEXTS, make_prose(500, 400_000), make_low_quality_text(501, 30)]
    rows = (
        score_quality(make_documents_df(spark, make_numbered_documents(texts)), model)
        .select("score")
        .collect()
    )
    for row, (indices, weights) in zip(
        rows, model.subwords.of_texts(pa.array([t or "" for t in texts])), strict=True
    ):
        exp_logits = np.exp(
            weights.astype(float) @ model.embeddings[indices] @ model.output
            + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
    assert rows[-1].score < 0.3 < rows[-2].score


def test_quality_filter_preserves_passing_rows_and_columns(spark, model):
    high_quality_doc = make_document(None, make_prose(600, 50), None, None)
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [
                high_quality_doc,
                high_quality_doc,
                make_document(1, make_low_quality_text(601, 50)),
            ],
        )
    )
    assert drop_low_quality(docs, model).collect() == docs.collect()[:2]


def test_empty_training_set_yields_scores_of_one_half(spark):
    docs = make_documents_df(spark, make_numbered_documents([None, "a"]))
    untrained_model = train_classifier(
        docs.limit(0), make_df(spark, LABEL_ROWS, LABEL_SCHEMA)
    )
    assert [row.score for row in score_quality(docs, untrained_model).collect()] == [
        0.5,
        0.5,
    ]
    assert score_quality(docs.limit(0), untrained_model).collect() == []
