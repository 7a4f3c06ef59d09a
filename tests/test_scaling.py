import itertools
import random
from collections import Counter
from types import SimpleNamespace

import pytest

from asset_triage.scaling import bundles
from asset_triage.scaling.checkpoints import measure, get_checkpoint_dir
from asset_triage.scaling.columns import evaluate_once
from asset_triage.scaling.joins import fits_broadcast, lookup_join
from asset_triage.scaling.ordering import top_n_per_group, number_rows, running_total
from tests.builders import make_df, session_settings


def explain_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_measured_size_includes_long_strings_nested_in_arrays(spark):
    measured = measure(
        spark.range(10).selectExpr("array(struct(repeat('x', 1000) AS text)) AS items"),
        longest="max(size(items))",
    )
    assert (measured.rows, measured.metrics) == (10, {"longest": 1})
    assert 10_000 < measured.size < 11_000


def test_rows_are_numbered_across_partitions_without_gaps(spark, as_if_large):
    numbered_df = number_rows(
        spark.range(1000).selectExpr("id", "if(id < 600, 0, id % 7) AS key"),
        ["key", "-id"],
        "n",
        start=5,
    ).table
    assert numbered_df.rdd.getNumPartitions() > 1
    expected_ids = sorted(
        range(1000), key=lambda id_: (0 if id_ < 600 else id_ % 7, -id_)
    )
    assert numbered_df.select("n", "id").collect() == list(
        enumerate(expected_ids, start=5)
    )


def test_number_rows_handles_empty_table(spark):
    assert number_rows(spark.range(0), ["id"], "n").table.collect() == []


def test_running_total_continues_across_range_partitions_of_large_group(
    spark, as_if_large
):
    rng = random.Random(1)
    amounts = {
        key: [rng.randrange(1, 9) for _ in range(group_size)]
        for key, group_size in enumerate([3, 500, 1, 40])
    }
    rows = [
        (key, step, amount)
        for key, values in amounts.items()
        for step, amount in enumerate(values)
    ]
    totals_df = running_total(
        make_df(spark, rows, "key int, step int, amount int"), "key", "step", "amount"
    )
    assert sorted(
        totals_df.select("key", "running_total", "group_total").collect()
    ) == [
        (key, total, sum(values))
        for key, values in amounts.items()
        for total in itertools.accumulate(values)
    ]


def test_lookup_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(0, 240_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    lookup = measure(spark.range(1000).selectExpr("id AS key", "1 AS found"))
    assert not fits_broadcast(lookup)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(facts_df, lookup, ["key"], "left").selectExpr(
            "spark_partition_id() AS task", "found"
        )
        partition_stats = (
            joined_df.groupBy("task").agg({"*": "count", "found": "sum"}).collect()
        )
    assert sum(row["count(1)"] for row in partition_stats) == 240_000
    assert sum(row["sum(found)"] for row in partition_stats) == 80_000 + 666
    assert max(row["count(1)"] for row in partition_stats) < 1.25 * 240_000 / 16


def test_repartition_packed_routes_rows_and_preserves_nulls_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "BLOCK_ROWS", 100)
    monkeypatch.setattr(bundles, "BUNDLE_ROWS", 7)
    df = spark.range(0, 1500, numPartitions=3).filter("id < 900")
    df = df.selectExpr(
        "nullif(id % 5, 0) AS kind",
        "int(id % 3) AS target",
        "nullif(id % 11, 3) / 7 AS value",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        repartitioned_df = bundles.repartition_packed(
            df, 4, "target", ["kind"]
        ).selectExpr("*", "spark_partition_id()")
        assert Counter(repartitioned_df.collect()) == Counter(
            df.select("*", "target").collect()
        )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    plan = explain_plan(
        top_n_per_group(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 5
        ),
        capsys,
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_evaluate_once_prevents_filter_from_duplicating_expression(spark, capsys):
    filtered_df = evaluate_once(spark.range(9), wave="sinh(id)").filter(
        "wave > 1 AND wave < 9"
    )
    assert explain_plan(filtered_df, capsys).count("SINH") == 1
