SELECT * FROM staging_failures UNION ALL SELECT * FROM intermediate_failures UNION ALL SELECT * FROM mart_failures
