WITH trials AS (SELECT asset_index, unnest([25, 50, 100, 150, 200]) AS tolerance_ft FROM asset_registry),
lights AS (
    SELECT t.tolerance_ft, t.asset_index, count(row_no) AS matched,
           matched >= 20 AND sum(low_performance) / matched >= 0.3 AS flagged
    FROM trials t LEFT JOIN reading_neighbours r
      ON r.asset_index = t.asset_index AND place = 1 AND matched_distance_ft <= tolerance_ft
    GROUP BY t.tolerance_ft, t.asset_index
)
SELECT tolerance_ft,
       sum(matched)::BIGINT AS matched_rows,
       sum(matched) / (SELECT nullif(count(*), 0) FROM clean_readings) AS match_rate,
       count(*) FILTER (matched > 0) AS matched_assets,
       count(*) FILTER (flagged) AS flagged_assets,
       count(*) FILTER (flagged AND asset_flag IS NOT TRUE) AS newly_flagged,
       count(*) FILTER (asset_flag AND NOT flagged) AS no_longer_flagged
FROM lights LEFT JOIN scored_assets USING (asset_index)
GROUP BY tolerance_ft
