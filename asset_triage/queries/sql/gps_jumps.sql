SELECT f.device_id, recorded_at, latitude, longitude, least(arriving.feet, leaving.feet) AS offset_ft,
       asset_source, asset_id
FROM matched_fixes f
JOIN track_steps arriving ON arriving.device_id = f.device_id AND arriving.place = f.place AND arriving.back = 1
JOIN track_steps leaving ON leaving.device_id = f.device_id AND leaving.place = f.place + 1 AND leaving.back = 1
JOIN track_steps past ON past.device_id = f.device_id AND past.place = f.place + 1 AND past.back = 2
WHERE arriving.seconds <= 60 AND leaving.seconds <= 60
  AND arriving.feet / arriving.seconds > 150 AND leaving.feet / leaving.seconds > 150 AND past.feet / past.seconds <= 150
