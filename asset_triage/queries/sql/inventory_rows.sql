-- Every row of both public inventories, under common names.
WITH layers AS (
    SELECT *, 0 AS layer, 'city_streetlight' AS asset_source, facilityid AS listed_id FROM streetlights
    UNION ALL BY NAME
    SELECT *, 1 AS layer, 'traffic_roadway_light' AS asset_source, assetid AS listed_id FROM roadway_lights
)
SELECT * REPLACE (regexp_replace(subtype, $outer_space, '', 'g') AS subtype),
       coalesce(listed_id, 'nan') AS asset_id,
       try_cast(regexp_extract(lat_, $number, 1) AS DOUBLE) AS asset_latitude,
       try_cast(regexp_extract(long_, $number, 1) AS DOUBLE) AS asset_longitude,
       coalesce(contains(lower(subtype), 'service meter'), false) AS is_meter,
       coalesce(abs(asset_latitude) <= 90 AND abs(asset_longitude) <= 180, false) AS is_located
FROM layers
