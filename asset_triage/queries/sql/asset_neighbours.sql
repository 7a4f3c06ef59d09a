-- Each light with every other within 500 ft. 0.0014 degrees of latitude are 510 ft.
SELECT a.asset_index, a.asset_source, a.asset_id,
       b.asset_index AS other_index, b.asset_source AS other_source, b.asset_id AS other_id,
       2 * asin(sqrt(least(1, pow(sin(radians(b.asset_latitude - a.asset_latitude) / 2), 2)
           + cos(radians(a.asset_latitude)) * cos(radians(b.asset_latitude))
           * pow(sin(radians(b.asset_longitude - a.asset_longitude) / 2), 2)))) * 6371000 / 0.3048 AS distance_ft
FROM asset_registry a
JOIN asset_registry b ON b.asset_latitude BETWEEN a.asset_latitude - 0.0014 AND a.asset_latitude + 0.0014
WHERE a.asset_index != b.asset_index AND distance_ft <= 500
