SELECT zoom,
       least(greatest(floor(n * (asset_longitude + 180) / 360), 0), n - 1)::INTEGER AS tile_x,
       least(greatest(floor(n * (1 - asinh(tan(radians(asset_latitude))) / pi()) / 2), 0), n - 1)::INTEGER AS tile_y,
       count(*) FILTER (severity_tier = 'Critical') AS critical_assets,
       count(*) FILTER (severity_tier = 'High') AS high_assets,
       min(rank_overall) AS best_rank,
       avg(asset_latitude) AS center_latitude,
       avg(asset_longitude) AS center_longitude
FROM (SELECT *, 2 ** zoom AS n FROM (SELECT *, unnest([6, 9, 12, 15]) AS zoom FROM mapped_assets))
GROUP BY ALL
