SELECT total_rows, eligible_rows, matched_rows,
       eligible_rows - matched_rows AS unmatched_rows,
       matched_rows / nullif(eligible_rows, 0) AS match_rate,
       matched_rows / nullif(total_rows, 0) * 100 AS matched_pct_of_total
FROM match_profile
