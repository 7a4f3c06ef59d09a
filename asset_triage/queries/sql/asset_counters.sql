SELECT asset_source, asset_id,
       count(*) AS observation_count,
       sum(low_performance)::BIGINT AS low_performance_count,
       sum(lux_mean) AS lux_mean_sum,
       sum(lux_mean_capped) AS lux_mean_capped_sum,
       sum(matched_distance_ft) AS distance_ft_sum
FROM matches
GROUP BY ALL
