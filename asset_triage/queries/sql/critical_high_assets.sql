SELECT asset_source, asset_id, observation_count, pct_low_performance, asset_latitude, asset_longitude, severity_tier
FROM mapped_assets
