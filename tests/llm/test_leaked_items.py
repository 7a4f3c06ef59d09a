import pytest

from asset_triage.llm.decontamination import (
    find_contamination,
    leaks_by_item,
    unleaked_items,
)
from asset_triage.scaling.checkpoints import checkpoint
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    make_numbered_documents,
    make_prose,
    with_clashing_columns,
)

ITEMS = [
    ("a", make_prose(1, 20)),
    ("a", make_prose(2, 20)),
    (None, make_prose(3, 10)),
    *[("safe", make_prose(4, 20))] * 2,
    ("no", None),
]
DOCS = [
    *make_numbered_documents(EDGE_CASE_TEXTS),
    make_document(20, f"{make_prose(1, 20)} {make_prose(5, 60)}"),
    *[make_document(22, f"{make_prose(1, 20)} {make_prose(6, 20)}")] * 2,
    make_document(21, f"{make_prose(7, 20)} {make_prose(1, 20)}"),
    make_document(None, make_prose(3, 10)),
]


@pytest.fixture(scope="module")
def scanned(spark):
    benchmark = with_clashing_columns(
        make_df(spark, ITEMS, "item_id string, text string")
    )
    return (
        checkpoint(
            find_contamination(
                with_clashing_columns(make_documents_df(spark, DOCS)), benchmark
            )
        ),
        benchmark,
    )


def test_reports_document_count_and_most_contaminated_document_per_item(scanned):
    unleaked_rows = [("safe", 0, None, None), ("no", 0, None, None)]
    assert_same_rows(
        leaks_by_item(*scanned).collect(),
        [("a", 4, 21, 0.5), ("", 1, None, 1.0), *unleaked_rows],
    )


def test_filters_out_leaked_items(scanned, as_if_large):
    result = unleaked_items(*scanned)
    assert result.columns == scanned[1].columns
    assert_same_rows(result.select("item_id", "text").collect(), ITEMS[3:])


def test_empty_corpus_has_no_leaks(scanned):
    contamination_df, benchmark = scanned
    assert [
        row.n_documents
        for row in leaks_by_item(contamination_df.limit(0), benchmark).collect()
    ] == [0] * 4
    assert unleaked_items(contamination_df.limit(0), benchmark).count() == len(ITEMS)
