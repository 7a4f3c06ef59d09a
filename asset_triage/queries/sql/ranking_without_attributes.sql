SELECT rank_overall, asset_id, asset_source, asset_latitude, asset_longitude,
       observation_count, low_performance_count, pct_low_performance,
       mean_lux_mean, mean_lux_mean_capped, mean_matched_distance_ft, asset_flag, severity_tier
FROM scored_assets
