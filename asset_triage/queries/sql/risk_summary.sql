SELECT * FROM (VALUES
    (1, 'upstream_total_rows', 2455221::DOUBLE, NULL),
    (2, 'upstream_zero_readings_pct', 23.12, NULL),
    (3, 'upstream_cutoff_lux', 0.5567, NULL),
    (4, 'upstream_cap_lux', 24.7667, NULL),
    (5, 'upstream_non_zero_underperforming_pct', 20.33, NULL),
    (6, 'upstream_low_performance_pct', 38.75, NULL),
    (7, 'total_input_rows', (SELECT total_rows FROM match_funnel), NULL),
    (8, 'eligible_rows_for_join', (SELECT eligible_rows FROM match_funnel), NULL),
    (9, 'matched_rows_within_tolerance', (SELECT matched_rows FROM match_funnel), NULL),
    (10, 'unmatched_rows_beyond_tolerance', (SELECT unmatched_rows FROM match_funnel), NULL),
    (11, 'match_rate_of_eligible_rows', (SELECT printf('%.6f', match_rate)::DOUBLE FROM match_funnel), NULL),
    (12, 'matched_rows_pct_of_total_input',
        (SELECT printf('%.4f', matched_pct_of_total)::DOUBLE FROM match_funnel), NULL),
    (13, 'total_assets_with_matches', (SELECT distinct_ids FROM asset_totals), NULL),
    (14, 'assets_meeting_min_observations', (SELECT rated_assets FROM asset_totals), NULL),
    (15, 'flagged_assets_count', (SELECT flagged_assets FROM asset_totals), NULL),
    (16, 'flagged_assets_pct_of_assets_with_matches',
        (SELECT printf('%.4f', flagged_assets / nullif(distinct_ids, 0) * 100)::DOUBLE FROM asset_totals), NULL),
    (17, 'critical_assets_count', (SELECT critical_assets FROM asset_totals), NULL),
    (18, 'high_assets_count', (SELECT high_assets FROM asset_totals), NULL),
    (19, 'moderate_assets_count', (SELECT moderate_assets FROM asset_totals), NULL),
    (20, 'low_assets_count', (SELECT low_assets FROM asset_totals), NULL),
    (21, 'insufficient_data_assets_count', (SELECT insufficient_data_assets FROM asset_totals), NULL),
    (22, 'critical_high_assets_shown_on_map', (SELECT mapped_assets FROM asset_totals), NULL),
    (23, 'join_method', NULL, 'nearest_neighbor_haversine'),
    (24, 'distance_tolerance_ft', 100, NULL),
    (25, 'min_observations', 20, NULL),
    (26, 'asset_flag_threshold', 0.3, NULL),
    (27, 'asset_flag_rule', NULL,
        'A light is flagged once its matches reach min_observations and its low share reaches asset_flag_threshold.'),
    (28, 'severity_basis', NULL, 'Tiers follow the share of matches that arrived flagged as low.'),
    (29, 'reference_map_used_in_automated_join', NULL, 'no'),
    (30, 'reference_map_file_provided', NULL, 'no'),
    (31, 'notes', NULL, 'Service meters take no readings. Lights without a match are in no count.')
) AS lines(line_no, metric, value, text_value)
