SELECT total_rows, eligible_rows, (SELECT count(*) FROM matches) AS matched_rows, * EXCLUDE (total_rows, eligible_rows)
FROM survey_profile
