SELECT reading_id, latitude, longitude, lux_mean, lux_mean_capped, low_performance
FROM parsed_readings WHERE all_numbers
