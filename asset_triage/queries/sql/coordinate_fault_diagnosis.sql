WITH trials AS (
    SELECT row_no, unnest([1, 2, 3, 4]) AS trial,
           unnest([r.latitude, r.longitude, r.latitude, -r.latitude]) AS latitude,
           unnest([r.longitude, r.latitude, -r.longitude, r.longitude]) AS longitude
    FROM parsed_readings r
    WHERE all_numbers
),
hits AS (
    SELECT row_no, min(trial) AS trial
    FROM trials JOIN asset_registry ON asset_latitude BETWEEN latitude - 0.0003 AND latitude + 0.0003
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
      AND 2 * asin(sqrt(least(1, pow(sin(radians(asset_latitude - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(asset_latitude))
           * pow(sin(radians(asset_longitude - longitude) / 2), 2)))) * 6371000 / 0.3048 <= 100
    GROUP BY row_no
)
SELECT delivered_on,
       CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_fix'
            WHEN trial IS NOT NULL THEN ['matched', 'swapped', 'longitude_sign', 'latitude_sign'][trial]
            WHEN NOT eligible THEN 'out_of_range'
            ELSE 'no_asset_nearby' END AS diagnosis,
       count(*) AS reading_count
FROM parsed_readings LEFT JOIN hits USING (row_no)
WHERE all_numbers
GROUP BY ALL
