from collections import Counter

import pytest

from asset_triage.llm import succession
from asset_triage.llm.succession import with_next_row
from tests.builders import make_df

ROW_SCHEMA = "id bigint, text string"


@pytest.mark.parametrize("count", [0, 1, 2, 3, 200])
def test_next_row_follows_descending_key_order_and_wraps_around(
    spark, as_if_large, count
):
    rows = [(None if n == count - 1 else 50 - n * n, str(n)) for n in range(count)]
    actual = with_next_row(make_df(spark, rows[::-1], ROW_SCHEMA), "id").collect()
    assert {row[:2]: row.next for row in actual} == dict(
        zip(rows, rows[1:] + rows[:1], strict=True)
    )
    assert len(actual) == count


def test_null_keys_and_duplicates_form_single_cycle_without_partition_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(succession, "COPIES_PER_PORTION", 10)
    rows = (
        [(None, str(n)) for n in range(400)]
        + [(7, "copy")] * 400
        + [(7, None), (None, None), (None, None)]
    )
    result = with_next_row(
        make_df(spark, rows, ROW_SCHEMA),
        "id",
        lambda df: df.selectExpr("*", "spark_partition_id() AS task"),
    )
    actual = result.collect()
    assert (
        Counter(row[:2] for row in actual)
        == Counter(row.next[:2] for row in actual)
        == Counter(rows)
    )
    partition_sizes = Counter(row.task for row in actual)
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < len(rows) / 3

    successors = {row[:2]: row.next[:2] for row in actual if row[:2] != row.next[:2]}
    cycle = [(7, "copy")]
    while successors:
        cycle.append(successors.pop(cycle[-1]))
    assert cycle[0] == cycle[-1] and set(cycle) == set(rows)
