-- Each eligible reading with every light within 200 ft, nearest first. 0.0006 degrees of latitude are 219 ft.
SELECT *,
       2 * asin(sqrt(least(1, pow(sin(radians(asset_latitude - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(asset_latitude))
           * pow(sin(radians(asset_longitude - longitude) / 2), 2)))) * 6371000 / 0.3048 AS matched_distance_ft,
       row_number() OVER (PARTITION BY row_no ORDER BY matched_distance_ft, asset_index) AS place
FROM parsed_readings JOIN asset_registry ON asset_latitude BETWEEN latitude - 0.0006 AND latitude + 0.0006
WHERE CASE WHEN eligible THEN matched_distance_ft <= 200 END
