WITH RECURSIVE positions(step, asset_index, asset_latitude, asset_longitude, reading_count) AS (
    SELECT 0, asset_index, asset_latitude, asset_longitude, NULL::BIGINT FROM asset_registry
    UNION ALL (
        WITH nearest AS (
            SELECT *, 2 * asin(sqrt(least(1, pow(sin(radians(asset_latitude - latitude) / 2), 2)
                       + cos(radians(latitude)) * cos(radians(asset_latitude))
                       * pow(sin(radians(asset_longitude - longitude) / 2), 2)))) * 6371000 / 0.3048 AS distance_ft
            FROM parsed_readings JOIN positions ON asset_latitude BETWEEN latitude - 0.0003 AND latitude + 0.0003
            WHERE low_performance = 0 AND lux_mean_capped > 0 AND isfinite(lux_mean_capped)
              AND CASE WHEN eligible THEN distance_ft <= 100 END
            QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance_ft, asset_index) = 1
        ),
        pulls AS (
            SELECT asset_index, count(*) AS readings,
                   weighted_avg(latitude - asset_latitude, lux_mean_capped) AS north,
                   weighted_avg(longitude - asset_longitude - 360 * floor((longitude - asset_longitude + 180) / 360),
                                lux_mean_capped) AS east
            FROM nearest
            GROUP BY ALL
            HAVING readings >= 20
        )
        SELECT step + 1, asset_index, asset_latitude + coalesce(north, 0),
               asset_longitude + coalesce(east - 360 * floor((asset_longitude + east + 180) / 360), 0), readings
        FROM positions LEFT JOIN pulls USING (asset_index)
        WHERE step < 3
    )
)
SELECT asset_source, asset_id, reading_count, p.asset_latitude AS refined_latitude,
       p.asset_longitude AS refined_longitude,
       2 * asin(sqrt(least(1, pow(sin(radians(p.asset_latitude - a.asset_latitude) / 2), 2)
           + cos(radians(a.asset_latitude)) * cos(radians(p.asset_latitude))
           * pow(sin(radians(p.asset_longitude - a.asset_longitude) / 2), 2)))) * 6371000 / 0.3048 AS shift_ft
FROM positions p JOIN asset_registry a USING (asset_index)
WHERE step = 3 AND reading_count IS NOT NULL
