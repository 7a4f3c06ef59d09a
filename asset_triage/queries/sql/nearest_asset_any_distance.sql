WITH nearest AS (
    SELECT reading_id, latitude, longitude, (
        SELECT min({
            'distance_ft': 2 * asin(sqrt(least(1, pow(sin(radians(asset_latitude - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(asset_latitude))
               * pow(sin(radians(asset_longitude - longitude) / 2), 2)))) * 6371000 / 0.3048,
            'asset_index': asset_index
        })
        FROM asset_registry
    ) AS best
    FROM parsed_readings ANTI JOIN matches USING (row_no)
    WHERE eligible
)
SELECT reading_id, latitude, longitude, asset_source, asset_id, best.distance_ft AS distance_ft
FROM nearest JOIN asset_registry ON asset_index = best.asset_index
