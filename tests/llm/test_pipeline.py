from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from asset_triage import InputError
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    make_low_quality_text,
    make_prose,
    with_clashing_columns,
    split_words,
    write_tables,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
# Fake credential used only for testing.
LEAKED_CREDENTIAL = " password=made-up-123"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        make_document(n, make_prose(n, 300), source="ab"[n % 2]) for n in range(80)
    ]
    low_quality = [
        make_document(100 + n, make_low_quality_text(n, 100)) for n in range(20)
    ]
    duplicates = [
        clean[0],
        make_document(200, clean[1][1]),
        make_document(201, clean[2][1] + " an"),
    ]
    edge_cases = [
        make_document(300 + n, text, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5]
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        *edge_cases,
        make_document(400, make_prose(400, 300) + LEAKED_CREDENTIAL, source="a"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(row[0], int(row in clean)) for row in clean[:40] + low_quality[:12]]

    pieces = corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path, labels=(labels, LABEL_SCHEMA)),
        f"{tmp_path}/out",
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)
    assert {row.doc_id for row in filtered} & set(range(300)) == {*range(80), 200, 201}
    assert sorted(
        row.doc_id for row in deduplicated if row.doc_id in range(300)
    ) == list(range(80))
    expected_redacted = make_document(
        400, make_prose(400, 300) + " password=<SECRET>", source="a"
    )
    assert len(redacted) == len(deduplicated) and [
        row[:5] for row in set(redacted) - set(deduplicated)
    ] == [expected_redacted]
    assert set(mixed) <= set(redacted) and {
        row[name] for row in mixed for name in CLASHING_COLUMNS
    } == {"mine"}
    word_count_a, word_count_b = (
        sum(len(split_words(row.text)) for row in mixed if row.source == source)
        for source in "ab"
    )
    assert 2.3 < word_count_a / word_count_b < 2.7
    assert Counter(
        row.doc_id for row in pieces.filter("piece = 0").collect()
    ) == Counter(row.doc_id for row in mixed)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark,
        write_tables(
            spark, tmp_path, documents=([], DOCUMENT_SCHEMA), labels=([], LABEL_SCHEMA)
        ),
    )
    assert pieces.collect() == [] and pieces.columns[-2:] == ["sequence_id", "offset"]


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=([make_document(n, "text") for n in range(4)], DOCUMENT_SCHEMA),
    )
    output_dir, started_stages = f"{tmp_path}/out", []

    def patch_stages(**conditions):
        def make_filter_stage(name):
            return lambda spark, docs, sf_dir: started_stages.append(
                name
            ) or docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_filter_stage(name)) for name in conditions],
        )

    patch_stages(
        first="doc_id > 0",
        second="assert_true(doc_id < 3, 'stopped by the test') IS NULL",
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    patch_stages(first="doc_id > 0", second="doc_id < 3")
    corpus_pipeline.main(["--data-dir", input_dir, "--output-dir", output_dir])
    assert started_stages == ["first", "second", "second"]
    assert capsys.readouterr().out.split() == [
        "first",
        "3",
        "rows",
        "second",
        "2",
        "rows",
    ]

    (tmp_path / "other").mkdir()
    with pytest.raises(InputError, match="was not made from"):
        corpus_pipeline.run(
            spark,
            write_tables(spark, tmp_path / "other", documents=([], DOCUMENT_SCHEMA)),
            output_dir,
        )
