"""Source inventory layers for lights and their column names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layer:
    """A source inventory. Every layer stores coordinates in `lat_` and `long_`.

    Attributes:
        source: The `asset_source` value for lights in this layer.
        lists_meters: Whether the layer also contains service meters, identified by its `subtype` column.
    """

    source: str
    id_column: str
    attributes: tuple[str, ...]
    lists_meters: bool = False

    @property
    def required_columns(self) -> tuple[str, ...]:
        """The columns this layer must have. All other attributes are optional."""
        return (self.id_column, "lat_", "long_") + (
            ("subtype",) if self.lists_meters else ()
        )


STREETLIGHTS = Layer("city_streetlight", "facilityid", ("fixturewat", "lastupdate"))
ROADWAY_LIGHTS = Layer(
    "traffic_roadway_light",
    "assetid",
    ("pole_id", "roadway", "fixture_type", "power_wattage", "life_cycle", "subtype"),
    lists_meters=True,
)
PRIVATE_LIGHTS = Layer("private_light", STREETLIGHTS.id_column, STREETLIGHTS.attributes)

# Layers used in a standard run. Their order determines how lights are numbered.
PUBLIC_LAYERS = (STREETLIGHTS, ROADWAY_LIGHTS)
ATTRIBUTES = STREETLIGHTS.attributes + ROADWAY_LIGHTS.attributes
