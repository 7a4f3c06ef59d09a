WITH judged AS (
    SELECT min_observations, threshold_pct,
           observation_count >= min_observations AND pct_low_performance >= threshold_pct / 100 AS flag,
           CASE WHEN coalesce(observation_count, 0) = 0 THEN NULL
                WHEN observation_count < min_observations THEN 'Insufficient data'
                WHEN low_performance_count / observation_count >= 0.5 THEN 'Critical'
                WHEN low_performance_count / observation_count >= threshold_pct / 100 THEN 'High'
                WHEN low_performance_count / observation_count >= 0.15 THEN 'Moderate'
                ELSE 'Low' END AS tier
    FROM (
        SELECT *, unnest([10, 15, 30, 50, 60]) AS threshold_pct
        FROM (SELECT *, unnest([10, 20, 50]) AS min_observations FROM scored_assets)
    )
)
SELECT min_observations, threshold_pct,
       count(*) FILTER (flag) AS flagged_assets,
       count(*) FILTER (tier = 'Critical') AS critical_assets,
       count(*) FILTER (tier = 'High') AS high_assets,
       count(*) FILTER (tier = 'Moderate') AS moderate_assets,
       count(*) FILTER (tier = 'Low') AS low_assets,
       count(*) FILTER (tier = 'Insufficient data') AS insufficient_data_assets,
       count(*) FILTER (tier = 'Critical' AND NOT flag) AS unflagged_critical_assets
FROM judged
GROUP BY ALL
