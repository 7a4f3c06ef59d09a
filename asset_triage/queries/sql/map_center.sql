SELECT avg(asset_latitude) AS center_latitude, avg(asset_longitude) AS center_longitude, count(*) AS mapped_assets
FROM mapped_assets
HAVING count(*) > 0
