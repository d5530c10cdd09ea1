SELECT * EXCLUDE (model_rows) FROM staging_failures
