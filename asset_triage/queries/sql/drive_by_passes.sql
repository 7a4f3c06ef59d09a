WITH timed AS (
    SELECT *, epoch_us(recorded_at) - lag(epoch_us(recorded_at)) OVER visit > 60000000 AS after_pause
    FROM matches
    WHERE device_id IS NOT NULL AND recorded_at IS NOT NULL
    WINDOW visit AS (PARTITION BY asset_index, device_id ORDER BY recorded_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY asset_index, device_id ORDER BY recorded_at) AS pass_no
    FROM timed
),
passes AS (
    SELECT asset_index, device_id, pass_no, count(*) AS readings, sum(low_performance) / count(*) >= 0.3 AS is_low
    FROM numbered
    GROUP BY ALL
)
SELECT asset_source, asset_id,
       count(*) AS pass_count,
       count(*) FILTER (is_low) AS low_pass_count,
       count(DISTINCT device_id) AS device_count,
       max(readings) AS largest_pass_readings,
       asset_flag
FROM passes JOIN scored_assets USING (asset_index)
GROUP BY ALL
