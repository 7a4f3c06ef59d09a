SELECT floor(asset_latitude * 100)::INTEGER AS area_lat, floor(asset_longitude * 100)::INTEGER AS area_lon,
       row_number() OVER (PARTITION BY area_lat, area_lon ORDER BY rank_overall)::INTEGER AS area_rank,
       count(*) OVER (PARTITION BY area_lat, area_lon) AS area_flagged_assets,
       asset_source, asset_id, rank_overall, severity_tier, pct_low_performance
FROM scored_assets
WHERE asset_flag
QUALIFY area_rank <= 20
