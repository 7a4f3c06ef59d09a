WITH listed AS (
    SELECT layer, source_row, asset_source, asset_id, asset_latitude, asset_longitude
    FROM inventory_rows WHERE NOT is_meter
    UNION ALL
    SELECT 2, source_row, 'private_light', coalesce(facilityid, 'nan'),
           try_cast(regexp_extract(lat_, $number, 1) AS DOUBLE),
           try_cast(regexp_extract(long_, $number, 1) AS DOUBLE)
    FROM private_lights
),
lights AS (
    SELECT * FROM listed WHERE abs(asset_latitude) <= 90 AND abs(asset_longitude) <= 180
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
metrics AS (
    SELECT layer, source_row, asset_source, asset_id, count(*) AS readings, sum(low_performance)::BIGINT AS low,
           sum(lux_mean_capped) / count(*) AS lux,
           CASE WHEN coalesce(readings, 0) = 0 THEN NULL
                WHEN readings < 20 THEN 'Insufficient data'
                WHEN low / readings >= 0.5 THEN 'Critical'
                WHEN low / readings >= 0.3 THEN 'High'
                WHEN low / readings >= 0.15 THEN 'Moderate'
                ELSE 'Low' END AS tier
    FROM nearest
    GROUP BY layer, source_row, asset_source, asset_id
)
SELECT row_number() OVER (
           ORDER BY list_position(['Critical', 'High', 'Moderate', 'Low', 'Insufficient data'], tier),
                    low / readings DESC, round(lux, 9), readings DESC, layer, source_row
       ) AS rank_overall,
       asset_source, asset_id, readings AS observation_count, low AS low_performance_count,
       low / readings AS pct_low_performance, readings >= 20 AND low / readings >= 0.3 AS asset_flag,
       tier AS severity_tier,
       s.observation_count AS previous_observation_count, s.severity_tier AS previous_tier
FROM metrics LEFT JOIN scored_assets s USING (asset_source, asset_id)
