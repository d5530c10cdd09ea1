WITH missed AS (
    SELECT DISTINCT pokemon_name, regexp_replace(strip_accents(lower(pokemon_name)), '[^a-z0-9]', '', 'g') AS sought
    FROM raw_usage ANTI JOIN entity_by_name ON entity = lower(pokemon_name)
),
spellings AS (
    SELECT pokemon_id, pokemon_name AS catalog_name,
           regexp_replace(strip_accents(lower(unnest([pokemon_name, species_name]))), '[^a-z0-9]', '', 'g') AS known
    FROM dim_pokemon
)
SELECT DISTINCT ON (pokemon_name) pokemon_name, pokemon_id, catalog_name, levenshtein(sought, known) AS distance,
       count(DISTINCT pokemon_id) OVER (PARTITION BY pokemon_name) AS candidates
FROM missed
LEFT JOIN spellings ON levenshtein(nullif(sought, ''), nullif(known, '')) <= 1
ORDER BY distance, pokemon_id
