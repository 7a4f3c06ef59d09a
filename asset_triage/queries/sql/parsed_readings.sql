-- Every raw reading with its five fields as text and as numbers.
WITH parsed AS (
    SELECT *, row_number() OVER () AS row_no,
           [latitude, longitude, lux_mean, lux_mean_capped, low_performance] AS texts,
           [try_cast(regexp_extract(t, $number, 1) AS DOUBLE)
            FOR t IN texts] AS numbers
    FROM lux_readings
),
typed AS (
    SELECT row_no, reading_id, device_id, recorded_at, delivered_on, texts,
           make_timestamp(epoch_us(recorded_at)) AS recorded_utc,
           numbers[1] AS latitude, numbers[2] AS longitude, numbers[3] AS lux_mean, numbers[4] AS lux_mean_capped,
           CASE WHEN regexp_full_match(texts[5], '(?i)[[:space:]]*true[[:space:]]*') THEN 1
                WHEN regexp_full_match(texts[5], '(?i)[[:space:]]*false[[:space:]]*') THEN 0
                ELSE try_cast(trunc(numbers[5]) AS INTEGER) END::BIGINT AS low_performance
    FROM parsed
)
SELECT *,
       latitude + longitude + lux_mean + lux_mean_capped + low_performance IS NOT NULL AS all_numbers,
       all_numbers AND abs(latitude) <= 90 AND abs(longitude) <= 180 AS eligible
FROM typed
