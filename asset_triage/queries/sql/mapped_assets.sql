SELECT * FROM scored_assets WHERE asset_flag AND severity_tier IN ('Critical', 'High')
