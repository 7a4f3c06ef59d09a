SELECT delivered_on,
       count(*) AS total_rows,
       count(*) FILTER (eligible) AS eligible_rows,
       100 * count(*) FILTER (eligible AND lux_mean_capped = 0) / count(*) AS zero_readings_pct,
       100 * coalesce(sum(low_performance) FILTER (eligible), 0) / count(*) AS low_performance_pct,
       100 * avg(low_performance) FILTER (eligible AND lux_mean_capped != 0) AS non_zero_underperforming_pct,
       count(*) FILTER (delivered_on - recorded_utc::DATE > 14) AS late_rows,
       count(*) FILTER (delivered_on > first_delivered_on) AS resent_rows
FROM (SELECT *, min(delivered_on) OVER (PARTITION BY reading_id) AS first_delivered_on FROM parsed_readings)
GROUP BY ALL
