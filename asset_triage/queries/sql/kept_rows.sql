SELECT l.* FROM located_rows l JOIN asset_row_audit USING (asset_source, source_row) WHERE outcome = 'kept'
