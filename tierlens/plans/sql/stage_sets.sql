SELECT ingested_at, source_url, payload FROM raw_sets
