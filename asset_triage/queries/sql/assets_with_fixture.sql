SELECT *,
       if(asset_source = 'city_streetlight', fixturewat, fixture_type) AS listed_kind,
       coalesce(nullif(lower(regexp_replace(listed_kind, $outer_space, '', 'g')), ''), '(none)') AS kind
FROM scored_assets
