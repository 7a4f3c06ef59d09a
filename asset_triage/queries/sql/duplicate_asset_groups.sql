WITH RECURSIVE reach(asset_index, member) AS (
    SELECT asset_index, asset_index FROM asset_registry
    UNION
    SELECT r.asset_index, other_index FROM reach r
    JOIN asset_neighbours n ON n.asset_index = member AND distance_ft <= 10
),
sites AS (
    SELECT r.asset_index, arg_min(m.asset_source, member) AS lead_source, arg_min(m.asset_id, member) AS lead_id,
           count(*) AS group_size,
           coalesce(sum(observation_count), 0)::BIGINT AS group_observation_count,
           coalesce(sum(low_performance_count), 0)::BIGINT AS group_low_count
    FROM reach r JOIN asset_registry m ON m.asset_index = member LEFT JOIN scored_assets s ON s.asset_index = member
    GROUP BY ALL
)
SELECT asset_source, asset_id, lead_source, lead_id, group_size, group_observation_count, group_low_count,
       CASE WHEN coalesce(group_observation_count, 0) = 0 THEN NULL
            WHEN group_observation_count < 20 THEN 'Insufficient data'
            WHEN group_low_count / group_observation_count >= 0.5 THEN 'Critical'
            WHEN group_low_count / group_observation_count >= 0.3 THEN 'High'
            WHEN group_low_count / group_observation_count >= 0.15 THEN 'Moderate'
            ELSE 'Low' END AS group_tier
FROM sites JOIN asset_registry USING (asset_index)
WHERE group_size > 1
