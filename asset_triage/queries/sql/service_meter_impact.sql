WITH lights AS (
    SELECT * FROM inventory_rows WHERE is_located
    QUALIFY row_number() OVER (PARTITION BY asset_source, asset_id ORDER BY source_row) = 1
),
nearest AS (
    SELECT *, 2 * asin(sqrt(least(1, pow(sin(radians(asset_latitude - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(asset_latitude))
               * pow(sin(radians(asset_longitude - longitude) / 2), 2)))) * 6371000 / 0.3048 AS distance_ft
    FROM parsed_readings JOIN lights ON asset_latitude BETWEEN latitude - 0.0003 AND latitude + 0.0003
    WHERE CASE WHEN eligible THEN distance_ft <= 100 END
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance_ft, layer, source_row) = 1
),
with_meters AS (
    SELECT asset_source, asset_id, count(*) AS readings, sum(low_performance)::BIGINT AS low FROM nearest GROUP BY ALL
)
SELECT asset_source, asset_id, is_meter AS is_service_meter,
       coalesce(s.observation_count, 0) AS observation_count,
       coalesce(s.low_performance_count, 0) AS low_performance_count,
       severity_tier,
       coalesce(readings, 0) AS count_with_meters,
       coalesce(low, 0) AS low_count_with_meters,
       CASE WHEN coalesce(readings, 0) = 0 THEN NULL
            WHEN readings < 20 THEN 'Insufficient data'
            WHEN low / readings >= 0.5 THEN 'Critical'
            WHEN low / readings >= 0.3 THEN 'High'
            WHEN low / readings >= 0.15 THEN 'Moderate'
            ELSE 'Low' END AS tier_with_meters
FROM lights LEFT JOIN with_meters USING (asset_source, asset_id)
LEFT JOIN scored_assets s USING (asset_source, asset_id)
WHERE readings IS DISTINCT FROM s.observation_count OR low IS DISTINCT FROM s.low_performance_count
