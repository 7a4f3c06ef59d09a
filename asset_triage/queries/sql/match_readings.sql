SELECT reading_id, asset_index, asset_source, asset_id, low_performance, lux_mean, lux_mean_capped, matched_distance_ft
FROM matches
