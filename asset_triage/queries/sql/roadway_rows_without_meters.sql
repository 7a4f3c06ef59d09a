SELECT asset_source, source_row, asset_id, lat_ AS asset_latitude, long_ AS asset_longitude,
       pole_id, roadway, fixture_type, power_wattage, life_cycle, subtype
FROM inventory_rows
WHERE asset_source = 'traffic_roadway_light' AND NOT is_meter
