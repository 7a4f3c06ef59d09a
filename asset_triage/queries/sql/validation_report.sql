SELECT * FROM (VALUES
    (1, 'observed_total_rows_in_input', (SELECT total_rows::DOUBLE FROM survey_profile), NULL),
    (2, 'observed_zero_readings_count', (SELECT zero_count FROM survey_profile), NULL),
    (3, 'observed_zero_readings_pct', (SELECT printf('%.4f', zero_pct)::DOUBLE FROM survey_profile), NULL),
    (4, 'observed_cap_value_used_lux', (SELECT printf('%.6f', observed_cap)::DOUBLE FROM survey_profile), NULL),
    (5, 'observed_cutoff_value_used_lux', (SELECT printf('%.6f', observed_cutoff)::DOUBLE FROM survey_profile), NULL),
    (6, 'observed_low_performance_count', (SELECT low_performance_count FROM survey_profile), NULL),
    (7, 'observed_low_performance_share_pct',
        (SELECT printf('%.4f', low_performance_pct)::DOUBLE FROM survey_profile), NULL),
    (8, 'expected_total_rows', 2455221, NULL),
    (9, 'expected_zero_readings_pct', 23.12, NULL),
    (10, 'expected_cap_lux', 24.7667, NULL),
    (11, 'expected_cutoff_lux', 0.5567, NULL),
    (12, 'baseline_non_zero_underperforming_pct', 20.33, NULL),
    (13, 'expected_low_performance_pct', 38.75, NULL),
    (14, 'join_method', NULL, 'nearest_neighbor_haversine'),
    (15, 'distance_tolerance_ft', 100, NULL),
    (16, 'min_observations', 20, NULL),
    (17, 'asset_flag_threshold', 0.3, NULL)
) AS lines(line_no, metric, value, text_value)
