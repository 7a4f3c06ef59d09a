SELECT CASE grouping(l.asset_source, kind) WHEN 0 THEN 'fixture' WHEN 1 THEN 'source' ELSE 'total' END AS level,
       coalesce(l.asset_source, '(all)') AS asset_source,
       coalesce(kind, '(all)') AS fixture,
       count(*) AS matched_assets,
       count(*) FILTER (observation_count >= 20) AS rated_assets,
       count(*) FILTER (asset_flag) AS flagged_assets,
       count(*) FILTER (severity_tier = 'Critical') AS critical_assets,
       flagged_assets / nullif(rated_assets, 0) AS flag_rate,
       sum(mean_lux_mean_capped * observation_count) / sum(observation_count) AS mean_lux_capped
FROM assets_with_fixture l
GROUP BY ROLLUP (l.asset_source, kind)
