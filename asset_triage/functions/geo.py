"""Spherical geometry helpers. Coordinates are in degrees."""

from __future__ import annotations

import math

from asset_triage.functions.sql import double_literal

# The mean radius of the Earth and the length of the international foot.
EARTH_RADIUS_M = 6371000.0
METERS_PER_FOOT = 0.3048

MAX_LATITUDE = 90
MAX_LONGITUDE = 180


def is_valid_coordinate(latitude: str, longitude: str) -> str:
    """Check that latitude and longitude are within their valid ranges, inclusive."""
    return (
        f"(abs({latitude}) <= {MAX_LATITUDE} AND abs({longitude}) <= {MAX_LONGITUDE})"
    )


def haversine(
    lat1: str, lon1: str, lat2: str, lon2: str, cos_product: str | None = None
) -> str:
    """Return the haversine of the central angle between two points, which increases with distance.

    `cos_product` is an optional precomputed product of the cosines of both latitudes.
    """
    cos_product = cos_product or f"cos(radians({lat1})) * cos(radians({lat2}))"
    return (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + {cos_product} * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )


def haversine_to_ft(value: str) -> str:
    """Convert a `haversine` value to a great-circle distance in feet, preserving nulls."""
    angle = f"2 * asin(sqrt(if({value} > 1, 1, {value})))"
    return f"({angle} * {double_literal(EARTH_RADIUS_M)} / {double_literal(METERS_PER_FOOT)})"


def distance_ft(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the great-circle distance between two points in feet."""
    return haversine_to_ft(haversine(lat1, lon1, lat2, lon2))


def unit_vector(latitude: str, longitude: str) -> dict[str, str]:
    """Convert a point to `x`, `y` and `z` on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": f"cos(radians({latitude})) * cos(radians({longitude}))",
        "y": f"cos(radians({latitude})) * sin(radians({longitude}))",
        "z": f"sin(radians({latitude}))",
    }


def wrap_longitude(longitude: str) -> str:
    """Wrap a longitude or longitude difference into [-180, 180) without losing precision."""
    value = f"({longitude})"
    return f"({value} + CASE WHEN {value} >= 180 THEN -360 WHEN {value} < -180 THEN 360 ELSE 0 END)"


def z_order(latitude: str, longitude: str) -> str:
    """Return the point's Z-order (Morton) code, a sort key that preserves spatial locality."""

    def spread_bits(fraction: str) -> str:
        # Parsing binary digits as base 4 inserts a zero bit between each pair of adjacent bits.
        return f"bigint(conv(bin(floor({fraction} * {2**31 - 1})), 4, 10))"

    return f"(2 * {spread_bits(f'({latitude} + 90) / 360')} + {spread_bits(f'({longitude} + 180) / 360')})"


def feet_to_radians(feet: float) -> float:
    """Convert a distance in feet to a central angle in radians, capped at pi."""
    return min(feet * METERS_PER_FOOT / EARTH_RADIUS_M, math.pi)
