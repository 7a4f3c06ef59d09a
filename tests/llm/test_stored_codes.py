import numpy as np
import pytest

from asset_triage import InputError
from asset_triage.llm.vector_codes import (
    add_vectors,
    compress_vectors,
    publish_codes,
    published_codes,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns

ROWS = list(enumerate(np.random.default_rng(0).normal(size=(60, 4)).tolist()))


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    ).coalesce(2)


def reference_code(vector, codebooks):
    quantized = np.floor(np.pad(vector, (0, 4 - len(vector))) * 4096).astype(int)
    distances = ((quantized.reshape(2, 1, 2) - codebooks) ** 2).sum(axis=2)
    return bytes(distances.argmin(axis=1).tolist()).hex(), int(
        distances.min(axis=1).sum()
    )


def test_incremental_loads_are_idempotent_and_reuse_stored_codebooks(spark, tmp_path):
    output_dir = str(tmp_path)
    trained = publish_codes(
        compress_vectors(
            make_vectors_df(spark, ROWS[:40]), parts=2, entries=5, iterations=1
        ),
        output_dir,
    )
    incremental_rows = [*ROWS[40:], ROWS[0], (None, [0.5]), (70, [])]
    for _ in range(2):
        add_vectors(
            make_vectors_df(
                spark, [*incremental_rows, (71, None), (72, [float("nan")] * 4)]
            ),
            output_dir,
            load=1,
        )
    add_vectors(make_vectors_df(spark, []), output_dir, load=2)
    with pytest.raises(InputError, match="do not fit"):
        add_vectors(make_vectors_df(spark, [(73, [0.0] * 5)]), output_dir, load=3)

    stored = published_codes(spark, output_dir)
    assert np.array_equal(stored.codebooks, trained.codebooks)
    assert_same_rows(
        stored.codes.selectExpr("vec_id", "lower(hex(code))", "error").collect(),
        [
            (key, *reference_code(vector, trained.codebooks))
            for key, vector in ROWS[:40] + incremental_rows
        ],
    )


def test_training_warm_starts_from_given_codebooks(spark):
    vectors = make_vectors_df(spark, ROWS)
    initial, expected = (
        compress_vectors(vectors, parts=2, entries=5, iterations=n).codebooks
        for n in (1, 2)
    )
    assert np.array_equal(
        compress_vectors(vectors, iterations=1, start=initial).codebooks, expected
    )
    assert not np.array_equal(initial, expected)
