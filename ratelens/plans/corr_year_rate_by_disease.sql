-- Pearson correlation of Year and Rate within each disease; NULL under two pairs or zero variance.
WITH v AS (
  SELECT Disease, CAST(Year AS DOUBLE) AS x, CASE WHEN isnan(Rate) THEN NULL ELSE Rate END AS y
  FROM disease_rates WHERE Disease IS NOT NULL
),
p AS (SELECT Disease, x, y FROM v WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT d.Disease, CAST(coalesce(s.n, 0) AS BIGINT) AS n,
       CASE WHEN s.n >= 2 AND s.xmax > s.xmin AND s.ymax > s.ymin THEN greatest(-1.0, least(1.0, s.r)) END AS corr
FROM (SELECT DISTINCT Disease FROM v) d
LEFT JOIN (
  SELECT Disease, count(*) AS n, corr(y, x) AS r, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax
  FROM p GROUP BY Disease
) s ON s.Disease = d.Disease
