SELECT s.asset_source, severity_tier, least(floor(matched_distance_ft / 10) * 10, 90)::INTEGER AS band_start_ft,
       count(*) AS reading_count,
       count(*) FILTER (lux_mean_capped = 0) AS zero_count,
       avg(low_performance) AS low_share,
       avg(lux_mean_capped) AS mean_lux_capped
FROM matches JOIN scored_assets s USING (asset_index)
GROUP BY ALL
