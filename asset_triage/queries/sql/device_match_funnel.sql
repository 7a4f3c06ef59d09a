SELECT r.device_id,
       count(*) AS total_rows,
       count(*) FILTER (r.eligible) AS eligible_rows,
       count(m.row_no) AS matched_rows,
       eligible_rows - matched_rows AS unmatched_rows,
       matched_rows / nullif(eligible_rows, 0) AS match_rate,
       count(DISTINCT asset_index) AS assets_reached,
       avg(matched_distance_ft) AS mean_matched_distance_ft
FROM parsed_readings r LEFT JOIN matches m USING (row_no)
GROUP BY r.device_id
