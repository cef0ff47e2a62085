-- Mean Rate per Year within every disease.
WITH v AS (SELECT Disease, Year, CASE WHEN isnan(Rate) THEN NULL ELSE Rate END AS x FROM disease_rates)
SELECT Disease, Year, count(*) AS n, avg(x) AS mean FROM v
WHERE Disease IS NOT NULL AND Year IS NOT NULL AND x IS NOT NULL GROUP BY Disease, Year
