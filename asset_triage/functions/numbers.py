"""Strict number parsing and the two rounding methods used in reports."""

from __future__ import annotations

from asset_triage.functions.sql import double_literal, string

_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)\s*+\z"
)
_TRUE_PATTERN = r"(?i)\A\s*+true\s*+\z"
_FALSE_PATTERN = r"(?i)\A\s*+false\s*+\z"


def parse_number(text: str) -> str:
    """Return SQL that parses an ASCII decimal or infinity as a double, or null if `text` is neither.

    A plain cast also accepts `NaN`, `1d` and hexadecimal floats, and validating every value with
    a regex triples the cost of a scan. With `e0` appended, only plain decimals cast successfully,
    so the regex only runs on the few values that are padded, have an exponent or are invalid.
    """
    return f"""coalesce(
        CASE WHEN {text} >= '+' THEN try_cast({text} || 'e0' AS DOUBLE) END,
        CASE WHEN {text} RLIKE {string(_NUMBER_PATTERN)} THEN try_cast({text} AS DOUBLE) END)"""


def parse_flag(text: str) -> str:
    """Return SQL that parses `text` as a flag: true (1), false (0), or a number truncated to a signed 32-bit int."""
    return f"""bigint(CASE
        WHEN {text} = '0' THEN 0
        WHEN {text} = '1' OR {text} RLIKE {string(_TRUE_PATTERN)} THEN 1
        WHEN {text} RLIKE {string(_FALSE_PATTERN)} THEN 0
        WHEN {text} RLIKE {string(_NUMBER_PATTERN)} THEN try_cast(try_cast({text} AS DOUBLE) AS INT)
    END)"""


def is_positive_finite(value: str) -> str:
    """Return SQL that checks `value` is positive and finite, as required for weights and logarithms."""
    return f"({value} > 0 AND {value} < double('inf'))"


def round_scaled(value: str, decimals: int) -> str:
    """Return SQL that scales by a power of ten, rounds half to even and scales back: 2.675 becomes 2.68."""
    scale = double_literal(10**decimals)
    return f"(rint(({value}) * {scale}) / {scale})"


def round_exact(value: str, decimals: int) -> str:
    """Return SQL that rounds the exact binary value of a double, half to even: 2.675 becomes 2.67.

    Scaling can turn a near tie into an exact tie. Dekker's product recovers the rounding error of
    the multiplication, whose sign breaks the tie. Valid for up to 11 decimal places.
    """
    scale = double_literal(10**decimals)
    value = f"({value})"
    scaled = f"({value} * {scale})"
    split_product = f"({value} * {double_literal(2**27 + 1)})"
    high = f"({split_product} - ({split_product} - {value}))"
    rounding_error = f"(({high} * {scale} - {scaled}) + ({value} - {high}) * {scale})"
    return f"""CASE
        WHEN abs({scaled}) >= {double_literal(2**52)} THEN {value}
        WHEN abs({scaled} - rint({scaled})) = 0.5 THEN rint({scaled} + signum({rounding_error}) / 2) / {scale}
        ELSE rint({scaled}) / {scale}
    END"""


def format_fixed(value: str, decimals: int) -> str:
    """Return SQL that formats `round_exact` with trailing zeros. Negatives that round to zero keep their sign."""
    magnitude = f"abs({value})"
    return f"""CASE WHEN isnan({value}) THEN 'nan' ELSE concat(
        if(({value}) < 0, '-', ''),
        if({magnitude} = double('inf'), 'inf',
           format_number({round_exact(magnitude, decimals)}, '0.{"0" * decimals}')))
    END"""
