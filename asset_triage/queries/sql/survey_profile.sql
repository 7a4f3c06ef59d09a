SELECT count(*) AS total_rows,
       count(*) FILTER (eligible) AS eligible_rows,
       count(*) FILTER (eligible AND lux_mean_capped = 0) AS zero_count,
       coalesce(sum(low_performance) FILTER (eligible), 0)::BIGINT AS low_performance_count,
       max(lux_mean_capped) FILTER (eligible) AS observed_cap,
       max(lux_mean_capped) FILTER (eligible AND low_performance = 1 AND lux_mean_capped > 0) AS observed_cutoff,
       zero_count / nullif(total_rows, 0) * 100 AS zero_pct,
       low_performance_count / nullif(total_rows, 0) * 100 AS low_performance_pct
FROM parsed_readings
