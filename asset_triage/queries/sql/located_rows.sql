SELECT asset_source, source_row, asset_id, asset_latitude, asset_longitude FROM inventory_rows WHERE is_located
