SELECT * FROM asset_registry JOIN asset_metrics USING (asset_index)
