WITH totals AS (
    SELECT asset_source, asset_id, delivered_on,
           (sum(count(*)) OVER so_far)::BIGINT AS observation_count,
           (sum(sum(low_performance)) OVER so_far)::BIGINT AS low_performance_count
    FROM matches
    GROUP BY asset_source, asset_id, delivered_on
    WINDOW so_far AS (PARTITION BY asset_source, asset_id ORDER BY delivered_on)
)
SELECT asset_source, asset_id, delivered_on, if(flag, 'raised', 'cleared') AS change, observation_count,
       low_performance_count
FROM (SELECT *, observation_count >= 20 AND low_performance_count / observation_count >= 0.3 AS flag FROM totals)
QUALIFY flag != lag(flag, 1, false) OVER (PARTITION BY asset_source, asset_id ORDER BY delivered_on)
