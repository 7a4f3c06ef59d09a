SELECT severity_tier, count(*) AS asset_count FROM scored_assets GROUP BY ALL
