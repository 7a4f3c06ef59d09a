SELECT m.asset_source, m.asset_id, r.asset_source AS rival_source, r.asset_id AS rival_id,
       count(*) AS contested_count,
       sum(m.low_performance)::BIGINT AS low_performance_count,
       count(*) FILTER (r.matched_distance_ft - m.matched_distance_ft <= 10) AS close_call_count,
       count(*) / any_value(s.observation_count) AS contested_share
FROM matches m
JOIN reading_neighbours r ON r.row_no = m.row_no AND r.place = 2 AND r.matched_distance_ft <= 100
JOIN scored_assets s ON s.asset_index = m.asset_index
GROUP BY ALL
