"""Synthetic edge-case tables: polar coordinates, the antimeridian, co-located assets, nulls, infinities and duplicates."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import FEET_PER_DEGREE, FIRST_DELIVERY, make_reading

TOWN_COORDINATES = ((0.0, 0.0), (-16.5, 179.9995), (89.9992, 40.0), (47.1, -122.3))
INVALID_VALUES = (None, "", " \t", "NaN", "1d", "0x1p3", "1,5", "999", "-inf")


def write_edge_case_tables(output_dir) -> str:
    rng = random.Random(7)

    def jitter(latitude, longitude, feet):
        new_lat = min(latitude + rng.uniform(-feet, feet) / FEET_PER_DEGREE, 89.99999)
        new_lon = longitude + rng.uniform(-feet, feet) / FEET_PER_DEGREE / math.cos(
            math.radians(latitude)
        )
        return round(new_lat, 8), round((new_lon + 180) % 360 - 180, 8)

    def maybe_replace(value, replacements, probability=0.03):
        return rng.choice(replacements) if rng.random() < probability else value

    locations = [jitter(*town, 500) for town in TOWN_COORDINATES for _ in range(16)]
    locations += (
        [locations[0]] * 6
        + [jitter(*locations[20], 12) for _ in range(20)]
        + [(0.0, 0.0)]
    )
    rng.shuffle(locations)

    def write_inventory(name, id_column, coordinates, **attributes):
        rows = [
            {
                "source_row": 3 * index - 40,
                id_column: maybe_replace(
                    str(index), (None, "nan", "1", "1 ", "01"), 0.12
                ),
                "lat_": maybe_replace(str(latitude), INVALID_VALUES),
                "long_": maybe_replace(f" {longitude:.12e}", INVALID_VALUES),
                **{column: rng.choice(values) for column, values in attributes.items()},
            }
            for index, (latitude, longitude) in enumerate(coordinates)
        ]
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")

    light_attrs = {
        "fixturewat": ("100W HPS", "\u00a0100w hps ", "", None),
        "lastupdate": ("2019-04-17", "4/17/2019", None),
    }
    text_values = ("Rue Été", " rue été", 'a "b", c', None)
    write_inventory("streetlights", "facilityid", locations[:55], **light_attrs)
    write_inventory(
        "private_lights",
        "facilityid",
        [jitter(*location, 60) for location in locations[:10]],
        **light_attrs,
    )
    write_inventory(
        "roadway_lights",
        "assetid",
        locations[55:],
        subtype=("Light", "\u2003Light\t", "ServiceMeter", "old SERVICE METER", None),
        **dict.fromkeys(
            ("pole_id", "roadway", "fixture_type", "power_wattage", "life_cycle"),
            text_values,
        ),
    )

    rows = []
    for index, location in enumerate(locations):
        low_probability = rng.choice((0.02, 0.05, 0.2, 0.4, 0.9))
        for _ in range(rng.choice((0, 1, 8, 12))):
            timestamp = datetime(2025, 2, 27, 23, 58, tzinfo=UTC) + timedelta(
                days=rng.randrange(60)
            )
            device_id = maybe_replace(rng.randrange(5), (None,))
            for _ in range(6):
                timestamp += timedelta(seconds=rng.choice((0, 1, 59, 60, 60.000001)))
                latitude, longitude = jitter(
                    *location, maybe_replace(70, (600, 90_000), 0.1)
                )
                latitude, longitude = maybe_replace(
                    (latitude, longitude),
                    ((longitude, latitude), (-latitude, longitude), (0, "-0")),
                )
                is_low = rng.random() < low_probability
                lux = (
                    rng.choice((0, 0.25, -0.5))
                    if is_low
                    else rng.randrange(40, 1600) / 64
                )
                row = make_reading(
                    maybe_replace(latitude, INVALID_VALUES),
                    longitude,
                    maybe_replace(lux, INVALID_VALUES[:7]),
                    maybe_replace(
                        int(is_low),
                        ("TRUE", " false", "0.9", "2", "-1", "yes", "3e9"),
                        0.05,
                    ),
                    reading_id=maybe_replace(len(rows), (5,)),
                    device_id=device_id,
                    recorded_at=maybe_replace(
                        timestamp,
                        (None, datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC)),
                    ),
                    delivered_on=FIRST_DELIVERY
                    + timedelta(days=14 * rng.randrange(3, 9)),
                )
                if index % 30 == 0:
                    row["lux_mean"] = maybe_replace(
                        row["lux_mean"], ("inf", "-Infinity"), 0.1
                    )
                rows.append(row)
    rows += [
        {**row, "delivered_on": row["delivered_on"] + timedelta(days=14)}
        for row in rows[::40]
    ]
    rows += [make_reading(*locations[3], 0, 1, reading_id=1)] * (len(rows) // 2)
    rng.shuffle(rows)
    pq.write_table(pa.Table.from_pylist(rows), output_dir / "lux_readings.parquet")
    return str(output_dir)
