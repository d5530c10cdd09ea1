WITH calendar AS (
    SELECT tier, month, lag(month) OVER (PARTITION BY tier ORDER BY month) AS prev_month
    FROM (SELECT DISTINCT tier, month FROM raw_usage)
    QUALIFY prev_month IS NOT NULL
),
later AS (SELECT calendar.*, pokemon_name, usage_pct AS now FROM calendar JOIN stage_usage USING (tier, month)),
earlier AS (
    SELECT c.*, pokemon_name, usage_pct AS was
    FROM calendar c JOIN stage_usage u ON u.tier = c.tier AND u.month = c.prev_month
)
SELECT tier, month, prev_month, count(*) - count(was) AS entered, count(*) - count(now) AS departed,
       count(now + was) AS stayed, sum(abs(coalesce(now, 0) - coalesce(was, 0))) AS usage_moved
FROM later FULL JOIN earlier USING (tier, month, prev_month, pokemon_name)
GROUP BY ALL
