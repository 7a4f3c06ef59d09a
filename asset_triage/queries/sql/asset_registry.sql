SELECT row_number() OVER (ORDER BY layer, source_row) - 1 AS asset_index,
       asset_source, asset_id, asset_latitude, asset_longitude,
       fixturewat, lastupdate, pole_id, roadway, fixture_type, power_wattage, life_cycle, subtype
FROM (
    SELECT * FROM inventory_rows
    WHERE is_located AND NOT is_meter
    QUALIFY row_number() OVER (PARTITION BY asset_source, asset_id ORDER BY source_row) = 1
)
