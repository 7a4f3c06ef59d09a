SELECT asset_source, asset_id,
       row_number() OVER (
           PARTITION BY asset_index ORDER BY recorded_at DESC, reading_id, latitude, longitude, lux_mean_capped
       )::INTEGER AS evidence_no,
       rank_overall, reading_id, recorded_at, latitude, longitude, lux_mean_capped, matched_distance_ft
FROM scored_assets JOIN (
    SELECT DISTINCT asset_index, reading_id, recorded_at, latitude, longitude, lux_mean_capped, matched_distance_ft
    FROM matches
    WHERE low_performance > 0 AND recorded_at IS NOT NULL
) USING (asset_index)
WHERE asset_flag
QUALIFY evidence_no <= 5
