SELECT * EXCLUDE (model_rows) FROM mart_failures
