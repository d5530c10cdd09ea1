SELECT pokemon_name, teammate_name, tier, month, usage_rate, ingested_at,
    strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m') AS batch
FROM stage_teammates
