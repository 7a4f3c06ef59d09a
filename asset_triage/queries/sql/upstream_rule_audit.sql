SELECT delivered_on,
       count(*) AS eligible_rows,
       count(*) FILTER (lux_mean_capped NOT BETWEEN least(lux_mean, 24.7667) - 0.01 AND least(lux_mean, 24.7667) + 0.01)
           AS cap_mismatch_rows,
       count(*) FILTER (lux_mean < 0) AS negative_lux_rows,
       count(*) FILTER (low_performance NOT IN (0, 1)) AS odd_flag_rows,
       count(*) FILTER (low_performance = 0 AND lux_mean_capped <= 0.5567) AS dark_not_low_rows,
       count(*) FILTER (low_performance = 1 AND lux_mean_capped > 0.5567) AS bright_but_low_rows
FROM clean_readings
GROUP BY ALL
