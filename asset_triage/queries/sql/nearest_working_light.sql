WITH around AS (
    SELECT n.*, o.severity_tier, o.asset_flag
    FROM asset_neighbours n JOIN scored_assets o ON o.asset_index = other_index
),
working AS (
    SELECT * FROM around
    WHERE severity_tier IN ('Low', 'Moderate')
    QUALIFY row_number() OVER (PARTITION BY asset_index ORDER BY distance_ft, other_index) = 1
)
SELECT s.asset_source, s.asset_id, rank_overall,
       other_source AS working_source, other_id AS working_id, distance_ft AS working_distance_ft,
       (SELECT count(*) FROM around a WHERE a.asset_index = s.asset_index AND a.asset_flag) AS flagged_neighbours
FROM scored_assets s LEFT JOIN working USING (asset_index)
WHERE s.asset_flag
