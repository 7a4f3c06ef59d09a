SELECT a.device_id, a.place, back,
       (epoch_us(a.recorded_at) - epoch_us(b.recorded_at)) / 1e6 AS seconds,
       2 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))
           * 6371000 / 0.3048 AS feet,
       a.low_performance > 0 AND b.low_performance > 0 AS both_low
FROM (SELECT *, unnest([1, 2]) AS back FROM track_fixes) a
JOIN track_fixes b ON a.device_id = b.device_id AND a.place - back = b.place
