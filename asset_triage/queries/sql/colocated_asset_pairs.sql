SELECT asset_source, asset_id, other_source, other_id, distance_ft
FROM asset_neighbours
WHERE asset_index < other_index AND distance_ft <= 10
