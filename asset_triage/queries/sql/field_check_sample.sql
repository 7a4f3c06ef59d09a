SELECT asset_source, asset_id, severity_tier,
       row_number() OVER (stratum ORDER BY sha256(asset_source || '|' || asset_id))::INTEGER AS draw_no,
       rank_overall,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 25) AS weight
FROM scored_assets
WINDOW stratum AS (PARTITION BY asset_source, severity_tier)
QUALIFY draw_no <= 25
