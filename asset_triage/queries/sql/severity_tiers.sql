SELECT asset_source, asset_id, observation_count, pct_low_performance, severity_tier,
       list_position(['Critical', 'High', 'Moderate', 'Low', 'Insufficient data'], severity_tier)::BIGINT
           AS severity_rank
FROM scored_assets
