SELECT asset_source, asset_id,
       count(*) AS observation_count,
       count(*) FILTER (lux_mean_capped = 0) AS zero_count,
       quantile_cont(lux_mean_capped, 0.25) AS p25_lux,
       quantile_cont(lux_mean_capped, 0.5) AS median_lux,
       quantile_cont(lux_mean_capped, 0.75) AS p75_lux,
       max(lux_mean_capped) AS max_lux
FROM matches
GROUP BY ALL
