SELECT asset_source, source_row, asset_id, asset_latitude, asset_longitude, fixturewat, lastupdate
FROM standardized_rows
WHERE asset_source = 'city_streetlight'
