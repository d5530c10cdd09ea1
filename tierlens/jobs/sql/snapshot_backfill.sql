SELECT tier, month, outcome, usage_rows, moveset_rows, teammate_rows, rejected_rows
FROM response_row_counts
JOIN era_months USING (month)
WHERE is_last AND regexp_extract(tier, '^gen([0-9])[a-z]+$', 1) = generation::VARCHAR
