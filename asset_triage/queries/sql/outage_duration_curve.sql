WITH days AS (
    SELECT asset_index, recorded_utc::DATE AS day, avg(low_performance) >= 0.5 AS dark
    FROM matches
    WHERE recorded_at IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT *, lead(day) OVER in_order AS next_day,
           row_number() OVER in_order - row_number() OVER (PARTITION BY asset_index, dark ORDER BY day) AS series_no
    FROM days
    WINDOW in_order AS (PARTITION BY asset_index ORDER BY day)
),
outages AS (
    SELECT asset_source, count(next_day) = count(*) AS ended,
           (if(ended, max(next_day), max(day)) - min(day))::INTEGER AS duration_days
    FROM series JOIN asset_registry USING (asset_index)
    WHERE dark
    GROUP BY asset_source, asset_index, series_no
    HAVING count(*) >= 3
),
durations AS (
    SELECT asset_source, duration_days,
           (sum(count(*)) OVER (PARTITION BY asset_source ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (ended) AS ended_outages,
           count(*) FILTER (NOT ended) AS open_outages
    FROM outages
    GROUP BY asset_source, duration_days
)
SELECT *, product(1 - ended_outages / at_risk) OVER (PARTITION BY asset_source ORDER BY duration_days) AS still_dark_share
FROM durations
