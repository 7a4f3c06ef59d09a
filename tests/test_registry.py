import pytest

from asset_triage import ROADWAY_LIGHTS, STREETLIGHTS, InputError, asset_registry
from asset_triage.operators.registry import REGISTRY_COLUMNS
from asset_triage.plans.stored_tables import (
    refresh_stored_registry,
    store_registry,
    load_stored_registry,
)
from asset_triage.sinks.editions import Draft
from asset_triage.sources.workbooks import scan_asset_workbooks
from tests.builders import (
    STREETLIGHT_SCHEMA,
    WORKBOOK_SCHEMA,
    make_df,
    make_street_registry,
    workbook,
)

ROADWAY_SCHEMA = (
    "source_row bigint, assetid string, lat_ string, long_ string, subtype string"
)


def test_registry_keeps_first_valid_row_per_id_and_indexes_layers_sequentially(spark):
    streetlight_rows = [
        (9, "7", "3", "0"),
        (1, "7", "91", "0"),
        (5, "7", "2", "0"),
        (6, None, "4", "0"),
        (7, None, "5", "0"),
        (8, "07", "6", "0"),
    ]
    roadway_rows = [
        (1, "7", "7", "0", " Service Meter"),
        (2, "7", "8", "0", "\u00a0ServiceMeter\t"),
        (3, "8", "9", "0", "old SERVICE METER box"),
        (4, "9", "10", "0", None),
    ]
    registry = asset_registry(
        {
            STREETLIGHTS: make_df(spark, streetlight_rows, STREETLIGHT_SCHEMA),
            ROADWAY_LIGHTS: make_df(spark, roadway_rows, ROADWAY_SCHEMA),
        }
    )
    assert registry.columns == list(REGISTRY_COLUMNS)
    assert registry.select(
        "asset_index", "asset_id", "asset_latitude", "subtype"
    ).collect() == [
        (0, "7", 2.0, None),
        (1, "nan", 4.0, None),
        (2, "07", 6.0, None),
        (3, "7", 8.0, "ServiceMeter"),
        (4, "9", 10.0, None),
    ]


def test_invalid_inventories_raise_input_error(spark):
    streetlights_df = make_df(spark, [(1, "1", "1", "1")], STREETLIGHT_SCHEMA)
    with pytest.raises(
        InputError, match="traffic_roadway_light: missing columns assetid, subtype"
    ):
        asset_registry({ROADWAY_LIGHTS: streetlights_df})
    with pytest.raises(InputError, match="traffic_roadway_light: no rows"):
        asset_registry(
            {
                STREETLIGHTS: streetlights_df,
                ROADWAY_LIGHTS: make_df(spark, [], ROADWAY_SCHEMA),
            }
        )
    with pytest.raises(InputError, match="No light with a valid position"):
        asset_registry(
            {STREETLIGHTS: make_df(spark, [(1, "1", "north", "1")], STREETLIGHT_SCHEMA)}
        )


@pytest.fixture(scope="module")
def export(spark):
    header = ["FACILITYID", "lat_", "long_", "FIXTUREWAT"]
    first_workbook_rows = [
        [0, 10, 20],
        [1, 11.5, 20],
        [2, 12, 20, "LED"],
        ["z", 50, 20],
    ]
    workbooks = [
        (
            2,
            STREETLIGHTS.source,
            "b.xlsx",
            workbook([header, ["a", 51, 20], ["1", 77, 20]]),
        ),
        (1, STREETLIGHTS.source, "a.xlsx", workbook([header, *first_workbook_rows])),
        (3, STREETLIGHTS.source, "lost.xlsx", None),
    ]
    return scan_asset_workbooks(make_df(spark, workbooks, WORKBOOK_SCHEMA))


def test_refresh_preserves_indexes_and_is_idempotent(spark, export, tmp_path):
    store_registry(make_street_registry(spark, 4), str(tmp_path))
    first_refresh_df = refresh_stored_registry(export, str(tmp_path))
    assert sorted(
        first_refresh_df.select(
            "asset_index", "asset_id", "asset_latitude", "fixturewat", "change"
        ).collect()
    ) == [
        (0, "0", 10.0, None, "unchanged"),
        (1, "1", 11.5, None, "moved"),
        (2, "2", 12.0, "LED", "updated"),
        (3, "3", 13.0, None, "absent"),
        (4, "z", 50.0, None, "added"),
        (5, "a", 51.0, None, "added"),
    ]
    second_refresh_df = refresh_stored_registry(export, str(tmp_path))
    assert sorted(second_refresh_df.drop("change").collect()) == sorted(
        first_refresh_df.drop("change").collect()
    )
    assert any(
        "lost.xlsx,unreadable" in part.read_text()
        for part in tmp_path.glob("*/refused_files/*.csv")
    )


def test_failed_refresh_preserves_previous_registry(
    spark, export, tmp_path, monkeypatch
):
    previous_rows = store_registry(
        make_street_registry(spark, 2), str(tmp_path)
    ).collect()
    monkeypatch.delattr(Draft, "publish")
    with pytest.raises(AttributeError):
        refresh_stored_registry(export, str(tmp_path))
    assert load_stored_registry(spark, str(tmp_path)).collect() == previous_rows
