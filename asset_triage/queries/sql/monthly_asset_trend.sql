WITH months AS (
    SELECT asset_source, asset_id, date_trunc('month', recorded_utc)::DATE AS month_start,
           count(*) AS observation_count, sum(low_performance)::BIGINT AS low_performance_count,
           avg(low_performance) AS low_share
    FROM matches
    WHERE recorded_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       lag(low_share) OVER so_far AS previous_low_share,
       sum(low_performance_count) OVER so_far / sum(observation_count) OVER so_far AS cumulative_low_share
FROM months
WINDOW so_far AS (PARTITION BY asset_source, asset_id ORDER BY month_start)
