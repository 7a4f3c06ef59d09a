SELECT rank_overall AS rank, asset_id, asset_source, severity_tier, asset_latitude AS latitude,
       asset_longitude AS longitude,
       observation_count, low_performance_count,
       round_even(pct_low_performance * 100 * 100, 0) / 100 AS underperforming_pct,
       round_even(mean_lux_mean * 1000, 0) / 1000 AS mean_lux,
       round_even(mean_lux_mean_capped * 1000, 0) / 1000 AS mean_lux_capped,
       round_even(mean_matched_distance_ft * 100, 0) / 100 AS mean_match_distance_ft,
       fixturewat AS fixture_wattage_type, lastupdate AS last_update,
       pole_id, roadway, fixture_type, power_wattage, life_cycle, subtype
FROM scored_assets
WHERE asset_flag
ORDER BY rank_overall
LIMIT 20
