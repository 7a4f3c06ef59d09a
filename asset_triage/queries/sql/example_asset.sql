SELECT rank_overall AS rank, asset_id, asset_source, severity_tier,
       observation_count, low_performance_count,
       round_even(pct_low_performance * 100 * 100, 0) / 100 AS underperforming_pct,
       round_even(mean_lux_mean * 1000, 0) / 1000 AS mean_lux,
       round_even(mean_lux_mean_capped * 1000, 0) / 1000 AS mean_lux_capped,
       round_even(mean_matched_distance_ft * 100, 0) / 100 AS mean_match_distance_ft,
       asset_flag
FROM scored_assets
ORDER BY asset_flag DESC, rank_overall
LIMIT 1
