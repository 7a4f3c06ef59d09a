-- One row per numeric input field of every raw row, with its fault if it has one.
WITH fields AS (
    SELECT 'lux_readings' AS table_name, row_no, unnest([1, 2, 3, 4, 5]) AS field_no,
           unnest(['latitude', 'longitude', 'lux_mean', 'lux_mean_capped', 'low_performance']) AS field,
           unnest(texts) AS raw_value,
           unnest([latitude, longitude, lux_mean, lux_mean_capped, low_performance]) AS number
    FROM parsed_readings
    UNION ALL
    SELECT if(layer = 0, 'streetlights', 'roadway_lights'), NULL, unnest([1, 2]), unnest(['lat_', 'long_']),
           unnest([lat_, long_]), unnest([asset_latitude, asset_longitude])
    FROM inventory_rows
)
SELECT *,
       CASE WHEN regexp_full_match(coalesce(raw_value, ''), '[[:space:]]*') THEN 'missing'
            WHEN number IS NULL THEN 'not_a_number'
            WHEN field_no = 1 AND abs(number) > 90 OR field_no = 2 AND abs(number) > 180 THEN 'out_of_range'
       END AS fault
FROM fields
