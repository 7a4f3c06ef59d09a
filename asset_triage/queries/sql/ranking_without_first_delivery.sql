WITH metrics AS (
    SELECT asset_index,
           count(*) AS observation_count,
           sum(low_performance)::BIGINT AS low_performance_count,
           low_performance_count / observation_count AS pct_low_performance,
           sum(lux_mean) / count(*) AS mean_lux_mean,
           sum(lux_mean_capped) / count(*) AS mean_lux_mean_capped,
           sum(matched_distance_ft) / count(*) AS mean_matched_distance_ft,
           observation_count >= 20 AND pct_low_performance >= 0.3 AS asset_flag,
           CASE WHEN coalesce(observation_count, 0) = 0 THEN NULL
                WHEN observation_count < 20 THEN 'Insufficient data'
                WHEN low_performance_count / observation_count >= 0.5 THEN 'Critical'
                WHEN low_performance_count / observation_count >= 0.3 THEN 'High'
                WHEN low_performance_count / observation_count >= 0.15 THEN 'Moderate'
                ELSE 'Low' END AS severity_tier
    FROM matches
    WHERE delivered_on > (SELECT min(delivered_on) FROM lux_readings)
    GROUP BY asset_index
),
ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY list_position(['Critical', 'High', 'Moderate', 'Low', 'Insufficient data'], severity_tier),
                 pct_low_performance DESC, round(mean_lux_mean_capped, 9), observation_count DESC, asset_index
    ) AS rank_overall
    FROM metrics JOIN asset_registry USING (asset_index)
)
SELECT rank_overall, asset_id, asset_source, asset_latitude, asset_longitude,
       observation_count, low_performance_count, pct_low_performance,
       mean_lux_mean, mean_lux_mean_capped, mean_matched_distance_ft, asset_flag, severity_tier,
       count_before - observation_count AS withdrawn_count
FROM ranked JOIN (SELECT asset_index, count(*) AS count_before FROM matches GROUP BY ALL) USING (asset_index)
