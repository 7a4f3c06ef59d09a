SELECT reading_id, device_id, recorded_at, delivered_on, latitude, longitude, lux_mean, lux_mean_capped, low_performance
FROM parsed_readings
WHERE eligible
