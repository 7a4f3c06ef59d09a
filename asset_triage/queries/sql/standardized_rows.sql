SELECT layer AS source_order, asset_source, source_row, asset_id, lat_ AS asset_latitude, long_ AS asset_longitude,
       fixturewat, lastupdate, pole_id, roadway, fixture_type, power_wattage, life_cycle, subtype
FROM inventory_rows
