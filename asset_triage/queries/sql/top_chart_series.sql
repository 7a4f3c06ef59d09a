SELECT row_number() OVER (ORDER BY rank_overall DESC)::INTEGER AS bar_position,
       rank_overall,
       asset_id || ' (' || asset_source || ')' AS label,
       pct_low_performance * 100 AS pct_low
FROM (SELECT * FROM scored_assets WHERE asset_flag ORDER BY rank_overall LIMIT 20)
