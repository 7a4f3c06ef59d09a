SELECT count(*) AS matched_assets,
       count(DISTINCT asset_id) AS distinct_ids,
       count(*) FILTER (observation_count >= 20) AS rated_assets,
       count(*) FILTER (asset_flag) AS flagged_assets,
       count(*) FILTER (severity_tier = 'Critical') AS critical_assets,
       count(*) FILTER (severity_tier = 'High') AS high_assets,
       count(*) FILTER (severity_tier = 'Moderate') AS moderate_assets,
       count(*) FILTER (severity_tier = 'Low') AS low_assets,
       count(*) FILTER (severity_tier = 'Insufficient data') AS insufficient_data_assets,
       count(*) FILTER (asset_flag AND severity_tier IN ('Critical', 'High')) AS mapped_assets
FROM scored_assets
