-- Count, mean and centred sum of squares of Rate per County.
WITH v AS (
  SELECT County, CASE WHEN isnan(Rate) THEN NULL ELSE Rate END AS x
  FROM disease_rates WHERE County IS NOT NULL
)
SELECT County, count(x) AS n, avg(x) AS mean,
       CASE WHEN count(x) > 0 THEN var_pop(x) * count(x) END AS m2
FROM v GROUP BY County
