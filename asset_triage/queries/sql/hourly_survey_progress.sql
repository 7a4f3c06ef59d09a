SELECT device_id, date_trunc('hour', recorded_utc) AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS reading_count, sum(low_performance)::BIGINT AS low_performance_count,
       count(asset_index) AS matched_count
FROM (
    SELECT DISTINCT r.reading_id, r.device_id, r.recorded_utc,
                    r.latitude, r.longitude, r.lux_mean, r.lux_mean_capped, r.low_performance, asset_index
    FROM parsed_readings r LEFT JOIN matches USING (row_no)
    WHERE r.eligible AND r.device_id IS NOT NULL AND r.recorded_at IS NOT NULL
)
GROUP BY ALL
