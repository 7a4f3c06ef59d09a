"""Tests that compare batched rankings with Spark's built-in ordering, using synthetic data."""

import math
import random

import pytest

from asset_triage.scaling import rankings
from tests.builders import make_df


@pytest.mark.parametrize(
    ("at_once", "sampled"),
    [(1000, "true"), (16, "true"), (16, "id < 14"), (16, "false")],
)
def test_rank_many_matches_row_number_regardless_of_range_boundaries(
    spark, monkeypatch, at_once, sampled
):
    monkeypatch.setattr(rankings, "ROWS_AT_ONCE", at_once)
    rng = random.Random(0)
    scores = [0.0, -0.0, 0.1, -2.5, 1e300, math.inf, -math.inf, math.nan]
    rows = [
        (n, 7 * i, rng.randrange(3), rng.choice(scores), (n + i) % 3 == 0)
        for n in range(5)
        for i in range(90)
    ]
    df = make_df(
        spark, rows, "trial bigint, id bigint, tier int, score double, flag boolean"
    )
    ranked_df = rankings.rank_many(
        df,
        df.filter(f"trial = 0 AND {sampled}"),
        ranking="trial",
        rankings=5,
        item="id",
        items=90,
        order=("tier", "-score", "id"),
        mark="flag",
    )
    rank_expr = "row_number() OVER (PARTITION BY trial ORDER BY tier, -score, id)"
    actual = [
        (row.id, n, *pair)
        for row in ranked_df.collect()
        for n, pair in enumerate(zip(row.ranks, row.marks))
    ]
    assert sorted(actual) == sorted(
        df.selectExpr("id", "trial", rank_expr, "flag").collect()
    )
