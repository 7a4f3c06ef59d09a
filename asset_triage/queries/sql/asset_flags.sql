SELECT asset_source, asset_id, observation_count, pct_low_performance, asset_flag FROM scored_assets
