-- Rows per Disease value, largest first.
SELECT Disease, count(*) AS n FROM disease_rates WHERE Disease IS NOT NULL
GROUP BY Disease ORDER BY n DESC, Disease
