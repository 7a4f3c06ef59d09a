WITH RECURSIVE reach(origin, member) AS (
    SELECT rank_overall, asset_index FROM scored_assets WHERE asset_flag
    UNION
    SELECT origin, other_index
    FROM reach
    JOIN asset_neighbours n ON n.asset_index = member AND distance_ft <= 250
    JOIN scored_assets s ON s.asset_index = other_index AND asset_flag
)
SELECT min(rank_overall) AS best_rank,
       arg_min(asset_source, rank_overall) AS lead_source,
       arg_min(asset_id, rank_overall) AS lead_id,
       count(*) AS flagged_assets,
       count(*) FILTER (severity_tier = 'Critical') AS critical_assets,
       sum(low_performance_count) / sum(observation_count) AS pooled_low_share
FROM reach JOIN scored_assets ON asset_index = member
GROUP BY origin
HAVING origin = best_rank
