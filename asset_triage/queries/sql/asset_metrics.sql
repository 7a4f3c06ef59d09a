SELECT asset_index, observation_count, low_performance_count, pct_low_performance,
       mean_lux_mean, mean_lux_mean_capped, mean_matched_distance_ft
FROM scored_assets
