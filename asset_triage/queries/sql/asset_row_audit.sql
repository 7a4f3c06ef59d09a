SELECT asset_source, source_row, asset_id,
       CASE WHEN is_meter THEN 'service_meter'
            WHEN asset_latitude IS NULL OR asset_longitude IS NULL THEN 'bad_number'
            WHEN NOT is_located THEN 'out_of_range'
            WHEN source_row > kept_source_row THEN 'duplicate'
            ELSE 'kept' END AS outcome,
       kept_source_row
FROM (
    SELECT *, min(source_row) FILTER (is_located AND NOT is_meter) OVER (PARTITION BY asset_source, asset_id)
        AS kept_source_row
    FROM inventory_rows
)
