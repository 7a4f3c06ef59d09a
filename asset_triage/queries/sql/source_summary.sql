SELECT asset_source,
       count(*) AS assets_with_matches,
       count(*) FILTER (asset_flag) AS flagged_assets,
       count(*) FILTER (severity_tier = 'Critical') AS critical_assets,
       count(*) FILTER (severity_tier = 'High') AS high_assets,
       count(*) FILTER (severity_tier = 'Moderate') AS moderate_assets,
       count(*) FILTER (severity_tier = 'Low') AS low_assets,
       count(*) FILTER (severity_tier = 'Insufficient data') AS insufficient_data_assets,
       round_even(avg(pct_low_performance) * 100 * 100, 0) / 100 AS avg_pct_low_performance,
       median(observation_count) AS median_observation_count,
       round_even(flagged_assets / assets_with_matches * 100 * 100, 0) / 100 AS flag_rate_pct
FROM scored_assets
GROUP BY asset_source
