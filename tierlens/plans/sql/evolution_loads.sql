SELECT TRY_CAST(payload ->> 'id' AS BIGINT) AS chain_id, payload ->> '/chain/species/name' AS base_species,
       payload ->> 'chain' AS chain_json, ingested_at, source_url,
       row_number() OVER (PARTITION BY chain_id ORDER BY ingested_at DESC, payload DESC) AS age
FROM raw_evolutions
