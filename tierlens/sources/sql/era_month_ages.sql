SELECT generation, month, row_number() OVER (PARTITION BY generation ORDER BY month DESC) AS age
FROM discover_months
JOIN range(1, 10) AS generations (generation)
  ON generation = 9
  OR month <= CASE generation WHEN 6 THEN '2016-10' WHEN 7 THEN '2019-10' WHEN 8 THEN '2022-10' ELSE '2017-10' END
