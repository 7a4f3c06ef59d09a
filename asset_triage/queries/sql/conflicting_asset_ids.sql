WITH listed AS (
    SELECT *, first_value(asset_latitude) OVER same_id AS latitude,
           first_value(asset_longitude) OVER same_id AS longitude
    FROM inventory_rows
    WHERE is_located AND NOT is_meter
    WINDOW same_id AS (PARTITION BY asset_id ORDER BY layer, source_row)
)
SELECT asset_id,
       count(*) FILTER (layer = 0) AS streetlight_rows,
       count(*) FILTER (layer = 1) AS roadway_rows,
       count(DISTINCT (asset_latitude, asset_longitude)) AS distinct_positions,
       max(2 * asin(sqrt(least(1, pow(sin(radians(asset_latitude - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(asset_latitude))
           * pow(sin(radians(asset_longitude - longitude) / 2), 2)))) * 6371000 / 0.3048) AS max_offset_ft
FROM listed
GROUP BY asset_id
HAVING count(*) > 1
