SELECT a.asset_source, a.asset_id, a.asset_latitude, a.asset_longitude,
       count(*) FILTER (place = 1) AS observation_count,
       20 - observation_count AS readings_needed,
       count(row_no) AS readings_in_range,
       CASE WHEN readings_in_range = 0 THEN 'unvisited' WHEN observation_count = 0 THEN 'shadowed' ELSE 'thin' END
           AS gap_kind,
       max(recorded_at) FILTER (place = 1) AS last_recorded_at
FROM asset_registry a LEFT JOIN reading_neighbours r ON r.asset_index = a.asset_index AND matched_distance_ft <= 100
GROUP BY a.asset_source, a.asset_id, a.asset_latitude, a.asset_longitude
HAVING observation_count < 20
