-- Summary statistics of Rate for every disease.
WITH v AS (
  SELECT Disease, CASE WHEN isnan(Rate) THEN NULL ELSE Rate END AS x
  FROM disease_rates WHERE Disease IS NOT NULL
)
SELECT Disease, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY Disease
