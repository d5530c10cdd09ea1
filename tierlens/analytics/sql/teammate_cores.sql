WITH links AS (
    SELECT e.tier, e.month, e.pokemon_name AS low, e.teammate_name AS high,
           least(e.usage_rate, back.usage_rate) AS weight
    FROM partnerships e
    JOIN partnerships back USING (tier, month)
    WHERE back.pokemon_name = e.teammate_name AND back.teammate_name = e.pokemon_name AND low < high
)
SELECT tier, month,
       row_number() OVER (PARTITION BY tier, month
                          ORDER BY least(a.weight, b.weight, c.weight) DESC, a.low, b.low, b.high) AS position,
       a.low AS member_1, b.low AS member_2, b.high AS member_3, least(a.weight, b.weight, c.weight) AS strength
FROM links a
JOIN links b USING (tier, month)
JOIN links c USING (tier, month)
WHERE b.low = a.high AND c.low = a.low AND c.high = b.high
QUALIFY position <= 10
