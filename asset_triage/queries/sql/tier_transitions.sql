WITH periods AS (
    SELECT asset_index, recorded_utc >= TIMESTAMP '2025-04-01' AS is_after,
           CASE WHEN coalesce(count(*), 0) = 0 THEN NULL
                WHEN count(*) < 20 THEN 'Insufficient data'
                WHEN sum(low_performance) / count(*) >= 0.5 THEN 'Critical'
                WHEN sum(low_performance) / count(*) >= 0.3 THEN 'High'
                WHEN sum(low_performance) / count(*) >= 0.15 THEN 'Moderate'
                ELSE 'Low' END AS tier
    FROM matches
    GROUP BY ALL
)
SELECT asset_source, coalesce(b.tier, 'Not surveyed') AS tier_before, coalesce(a.tier, 'Not surveyed') AS tier_after,
       count(*) AS asset_count
FROM asset_registry
LEFT JOIN (SELECT * FROM periods WHERE NOT is_after) b USING (asset_index)
LEFT JOIN (SELECT * FROM periods WHERE is_after) a USING (asset_index)
GROUP BY ALL
