import math
import random
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from asset_triage.functions.clock import utc_date, utc_hour
from asset_triage.functions.geo import distance_ft, wrap_longitude
from asset_triage.functions.numbers import (
    format_fixed,
    parse_flag,
    parse_number,
    round_exact,
    round_scaled,
)
from asset_triage.functions.sql import string
from asset_triage.functions.text import normalize_group_label, strip
from tests.builders import make_df, session_settings


def evaluate_expr(spark, expr, values, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in values], f"x {data_type}")
        .selectExpr(expr)
        .collect()
    ]


def test_parse_number_accepts_ascii_decimals_and_infinities(spark):
    cases = {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        " 2\t": 2.0,
        "\n3\x0b": 3.0,
        "1e2": 100.0,
        "1E-2": 0.01,
        "inf": math.inf,
        "-Infinity": -math.inf,
        " +INF ": math.inf,
        "1e999": math.inf,
    }
    assert evaluate_expr(spark, parse_number("x"), cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(spark):
    # Synthetic, deliberately malformed values.
    invalid_values = [
        None,
        "",
        " ",
        "NaN",
        "1d",
        "2F",
        "0x1A",
        "0x1p3",
        "1,5",
        "1_0",
        "1e",
        "e0",
        ".",
        "-",
    ]
    invalid_values += ["１", "\x011", "1\x00", "\u00a01"]
    assert evaluate_expr(spark, parse_number("x"), invalid_values) == [None] * len(
        invalid_values
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("01.+-eEdfxp \t\x01", max_size=6), min_size=100, max_size=200))
def test_parse_number_fast_path_matches_reference_grammar(spark, texts):
    grammar = re.compile(r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*")
    assert evaluate_expr(spark, parse_number("x"), texts) == [
        float(text) if grammar.fullmatch(text) else None for text in texts
    ]


def test_parse_flag_truncates_decimals_and_accepts_boolean_strings(spark):
    cases = {
        "0.9": 0,
        "1.9": 1,
        "2": 2,
        "-1.5": -1,
        " True ": 1,
        "FALSE": 0,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
        "inf": None,
        "yes": None,
        "": None,
    }
    assert evaluate_expr(spark, parse_flag("x"), cases) == list(cases.values())


def test_round_scaled_and_round_exact_differ_on_near_ties(spark):
    assert evaluate_expr(
        spark, round_scaled("x", 2), [2.675, 17 / 32 * 100], "double"
    ) == [2.68, 53.12]
    assert evaluate_expr(
        spark, round_exact("x", 2), [2.675, 17 / 32 * 100], "double"
    ) == [2.67, 53.12]


@pytest.mark.parametrize("decimals", [2, 3, 6])
def test_exact_rounding_and_formatting_match_python(spark, decimals):
    rng = random.Random(decimals)
    values = [(n + 0.5) / 10**decimals for n in range(-1500, 1500)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(500)]
    values += [0.0, -1e-9, 1234567.891, 1e15, math.inf, -math.inf]
    assert evaluate_expr(spark, round_exact("x", decimals), values, "double") == [
        round(value, decimals) for value in values
    ]
    values.append(math.nan)
    assert evaluate_expr(spark, format_fixed("x", decimals), values, "double") == [
        f"{value:.{decimals}f}" for value in values
    ]


def test_group_labels_are_lowercased_and_stripped_of_unicode_whitespace(spark):
    texts = ["\u00a0Rue  Été\t\u2003", " ", None]
    assert evaluate_expr(spark, strip("x"), texts) == ["Rue  Été", "", None]
    assert evaluate_expr(spark, normalize_group_label("x"), texts) == [
        "rue  été",
        "(none)",
        "(none)",
    ]


def test_string_literals_escape_quotes_and_backslashes(spark):
    assert evaluate_expr(spark, string("it's \\n"), [None]) == ["it's \\n"]


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert evaluate_expr(spark, utc_date("x"), timestamps, "timestamp") == [
            date(2025, 3, 31),
            date(1969, 12, 31),
        ]
        assert evaluate_expr(
            spark, f"unix_seconds({utc_hour('x')}) % 86400", timestamps, "timestamp"
        ) == [23 * 3600, -3600]


def test_distance_handles_antimeridian_and_antipode(spark):
    antimeridian_distance, antipode_distance, null_distance = evaluate_expr(
        spark,
        distance_ft("0", "179.9999D", "0", "x"),
        [-179.9999, -0.0001, None],
        "double",
    )
    assert antimeridian_distance == pytest.approx(72.9626, abs=1e-4)
    assert antipode_distance == pytest.approx(math.pi * 6371000 / 0.3048)
    assert null_distance is None
    assert evaluate_expr(
        spark, wrap_longitude("x"), [180.0, -180.0, -359.5, 1e-9], "double"
    ) == [-180.0, -180.0, 0.5, 1e-9]
