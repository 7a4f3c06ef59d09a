WITH chained AS (
    SELECT f.*, feet, count(*) FILTER (feet IS NULL) OVER (PARTITION BY f.device_id ORDER BY f.place) AS chain
    FROM matched_fixes f
    LEFT JOIN (SELECT * FROM track_steps WHERE back = 1 AND both_low AND seconds <= 60 AND feet <= 100)
        USING (device_id, place)
)
SELECT device_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       arg_min(latitude, place) AS start_latitude, arg_min(longitude, place) AS start_longitude,
       arg_max(latitude, place) AS end_latitude, arg_max(longitude, place) AS end_longitude,
       count(*) AS fix_count, sum(feet) AS length_ft,
       count(*) - count(asset_index) AS unmatched_fixes, count(DISTINCT asset_index) AS assets_passed
FROM chained
GROUP BY device_id, chain
HAVING 2 * asin(sqrt(least(1, pow(sin(radians(end_latitude - start_latitude) / 2), 2)
    + cos(radians(start_latitude)) * cos(radians(end_latitude)) * pow(sin(radians(end_longitude - start_longitude) / 2), 2))))
    * 6371000 / 0.3048 >= 300
