WITH once AS (
    SELECT asset_index, count(*) AS unique_observation_count, sum(low_performance)::BIGINT AS unique_low_count
    FROM (
        SELECT DISTINCT asset_index, reading_id, device_id, recorded_at,
                        latitude, longitude, lux_mean, lux_mean_capped, low_performance
        FROM matches
    )
    GROUP BY ALL
)
SELECT asset_source, asset_id, observation_count, low_performance_count, severity_tier,
       unique_observation_count, unique_low_count,
       CASE WHEN coalesce(unique_observation_count, 0) = 0 THEN NULL
            WHEN unique_observation_count < 20 THEN 'Insufficient data'
            WHEN unique_low_count / unique_observation_count >= 0.5 THEN 'Critical'
            WHEN unique_low_count / unique_observation_count >= 0.3 THEN 'High'
            WHEN unique_low_count / unique_observation_count >= 0.15 THEN 'Moderate'
            ELSE 'Low' END AS unique_tier
FROM scored_assets JOIN once USING (asset_index)
WHERE unique_observation_count < observation_count
