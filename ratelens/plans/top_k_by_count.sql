-- The ten diseases with the most rows, ties by Disease.
WITH c AS (SELECT Disease, count(*) AS n FROM disease_rates WHERE Disease IS NOT NULL GROUP BY Disease)
SELECT CAST(row_number() OVER (ORDER BY n DESC, Disease) AS INTEGER) AS rank, Disease, n
FROM c ORDER BY rank LIMIT 10
