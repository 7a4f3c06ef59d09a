SELECT asset_id, asset_source, severity_tier, asset_latitude AS latitude, asset_longitude AS longitude,
       if(severity_tier = 'Critical', 'red', 'orange') AS color,
       printf('Asset ID: %s<br>Source: %s<br>Severity: %s<br>Observation count: %d<br>Underperforming count: %d<br>'
              || '%% underperforming: %.2f%%<br>Mean lux capped: %.3f<br>Mean match distance ft: %.2f',
              asset_id, asset_source, severity_tier, observation_count, low_performance_count,
              pct_low_performance * 100, mean_lux_mean_capped, mean_matched_distance_ft) AS popup
FROM mapped_assets
