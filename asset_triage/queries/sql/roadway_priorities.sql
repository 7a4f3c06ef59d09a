WITH roadways AS (
    SELECT coalesce(nullif(lower(regexp_replace(a.roadway, $outer_space, '', 'g')), ''), '(none)') AS name,
           count(*) AS registered_assets,
           count(rank_overall) AS matched_assets,
           count(*) FILTER (asset_flag) AS flagged_assets,
           sum(low_performance_count) / sum(observation_count) AS pooled_low_share,
           arg_min(s.asset_id, rank_overall) AS worst_asset_id
    FROM asset_registry a LEFT JOIN scored_assets s USING (asset_index)
    WHERE a.asset_source = 'traffic_roadway_light'
    GROUP BY ALL
)
SELECT name AS roadway, row_number() OVER (ORDER BY flagged_assets DESC, name) AS roadway_rank, * EXCLUDE (name)
FROM roadways
