-- Frequencies and ranks of every value of every text column.
WITH v AS (
  SELECT 'Jurisdiction' AS "column", Jurisdiction AS value FROM disease_rates
  UNION ALL SELECT 'Disease', Disease FROM disease_rates
  UNION ALL SELECT 'County', County FROM disease_rates
  UNION ALL SELECT 'Sex', Sex FROM disease_rates
), c AS (
  SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY "column", value
)
SELECT "column", value, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
