WITH usable AS (
    SELECT device_id, asset_index, lux_mean_capped AS lux
    FROM matches
    WHERE device_id IS NOT NULL AND lux_mean_capped > 0 AND isfinite(lux_mean_capped)
),
gain_0 AS (SELECT DISTINCT device_id, 1::DOUBLE AS gain FROM usable),
level_1 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_0 USING (device_id) GROUP BY ALL),
gain_1 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_1 USING (asset_index) GROUP BY ALL),
level_2 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_1 USING (device_id) GROUP BY ALL),
gain_2 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_2 USING (asset_index) GROUP BY ALL),
level_3 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_2 USING (device_id) GROUP BY ALL),
gain_3 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_3 USING (asset_index) GROUP BY ALL),
level_4 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_3 USING (device_id) GROUP BY ALL),
gain_4 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_4 USING (asset_index) GROUP BY ALL),
level_5 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_4 USING (device_id) GROUP BY ALL),
gain_5 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_5 USING (asset_index) GROUP BY ALL),
level_6 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_5 USING (device_id) GROUP BY ALL),
gain_6 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_6 USING (asset_index) GROUP BY ALL),
level_7 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_6 USING (device_id) GROUP BY ALL),
gain_7 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_7 USING (asset_index) GROUP BY ALL),
level_8 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_7 USING (device_id) GROUP BY ALL),
gain_8 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_8 USING (asset_index) GROUP BY ALL),
level_9 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_8 USING (device_id) GROUP BY ALL),
gain_9 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_9 USING (asset_index) GROUP BY ALL),
level_10 AS (SELECT asset_index, sum(lux) / sum(gain) AS level FROM usable JOIN gain_9 USING (device_id) GROUP BY ALL),
gain_10 AS (SELECT device_id, sum(lux) / sum(level) AS gain FROM usable JOIN level_10 USING (asset_index) GROUP BY ALL)
SELECT device_id, count(*) AS reading_count, count(DISTINCT asset_index) AS asset_count, gain
FROM usable JOIN gain_10 USING (device_id)
GROUP BY ALL
