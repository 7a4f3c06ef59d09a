SELECT floor(r.latitude * 1000)::INTEGER AS cell_lat, floor(r.longitude * 1000)::INTEGER AS cell_lon,
       count(*) AS eligible_count,
       count(*) FILTER (asset_index IS NULL) AS unmatched_count,
       count(*) FILTER (asset_index IS NULL AND r.low_performance = 0) AS lit_count,
       avg(r.lux_mean_capped) FILTER (asset_index IS NULL) AS mean_lux_capped
FROM parsed_readings r LEFT JOIN matches USING (row_no)
WHERE r.eligible
GROUP BY ALL
HAVING unmatched_count > 0
