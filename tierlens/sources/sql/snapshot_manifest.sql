WITH suffixes AS (
    SELECT unnest(['ou', 'uu', 'ru', 'nu', 'pu', 'ubers', 'lc']) AS suffix
    UNION
    SELECT tier[5:] FROM raw_movesets WHERE regexp_full_match(tier, 'gen[0-9][a-z]+')
),
expected AS (
    SELECT 'gen' || generation || suffix AS tier, month, generation, if(suffix = 'ou', 1695, 1630)::BIGINT AS rating
    FROM (SELECT *, unnest((SELECT list(suffix) FROM suffixes)) AS suffix FROM era_months)
)
SELECT *, format('https://stats.example/stats/{}/chaos/{}-{}.json', month, tier, rating) AS source_url,
       EXISTS (SELECT 1 FROM raw_movesets r WHERE r.tier = e.tier AND r.month = e.month) AS already_loaded
FROM expected e
