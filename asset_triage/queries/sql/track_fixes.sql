SELECT device_id, recorded_at, latitude, longitude, low_performance,
       row_number() OVER (PARTITION BY device_id ORDER BY recorded_at) AS place
FROM (
    SELECT * FROM clean_readings
    WHERE device_id IS NOT NULL AND recorded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, recorded_at ORDER BY latitude, longitude, low_performance) = 1
)
