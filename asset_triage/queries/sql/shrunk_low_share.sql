WITH shares AS (
    SELECT asset_source, asset_id, observation_count, least(greatest(pct_low_performance, 0), 1) AS raw_share
    FROM scored_assets
),
priors AS (
    SELECT asset_source, avg(raw_share) AS m,
           if(count(DISTINCT raw_share) < 2, 0, greatest(m * (1 - m) / var_pop(raw_share) - 1, 0)) AS k
    FROM shares
    WHERE observation_count >= 20
    GROUP BY asset_source
)
SELECT shares.*, m AS prior_mean, coalesce(k, 0) AS prior_strength,
       if(k > 0, (observation_count * raw_share + k * m) / (observation_count + k), raw_share) AS shrunk_share
FROM shares LEFT JOIN priors USING (asset_source)
