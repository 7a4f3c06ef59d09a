WITH days AS (
    SELECT asset_index, recorded_utc::DATE AS day, avg(low_performance) >= 0.5 AS dark
    FROM matches
    WHERE recorded_at IS NOT NULL
    GROUP BY ALL
),
runs AS (SELECT *, bool_and(dark) OVER (PARTITION BY asset_index ORDER BY day DESC) AS in_run FROM days)
SELECT asset_source, asset_id,
       count(*) FILTER (in_run) AS dark_days,
       min(day) FILTER (in_run) AS dark_since,
       max(day) AS last_surveyed_on,
       max(day) FILTER (NOT in_run) AS last_good_on,
       severity_tier
FROM runs JOIN scored_assets USING (asset_index)
GROUP BY ALL
HAVING dark_days >= 3
