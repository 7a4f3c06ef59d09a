SELECT *
FROM track_fixes
LEFT JOIN (
    SELECT DISTINCT m.latitude, m.longitude, r.asset_index, r.asset_source, r.asset_id
    FROM matches m JOIN asset_registry r USING (asset_index)
) USING (latitude, longitude)
