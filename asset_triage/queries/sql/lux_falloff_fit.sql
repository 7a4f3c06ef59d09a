WITH healthy AS (SELECT asset_index, kind AS fixture FROM assets_with_fixture WHERE severity_tier = 'Low'),
fits AS (
    SELECT asset_source, fixture, count(*) AS reading_count,
           count(*) >= 20 AND max(x) - min(x) >= 1 AND count(DISTINCT lux_mean) > 1 AS can_fit,
           regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_r2(y, x) AS r2
    FROM (SELECT *, matched_distance_ft AS x, ln(lux_mean) AS y FROM matches WHERE lux_mean > 0 AND isfinite(lux_mean))
    JOIN healthy USING (asset_index)
    GROUP BY ALL
)
SELECT asset_source, fixture, reading_count,
       if(can_fit, a, NULL) AS intercept, if(can_fit, b, NULL) AS slope_per_ft, if(can_fit, r2, NULL) AS r_squared
FROM fits
