-- One-way ANOVA of Rate over the five counties with the most rows (missing rates counted);
-- p = I(x; a, b) with x = SSW / (SSW + SSB), a = df_within / 2, b = df_between / 2 = 2.
WITH v AS (
  SELECT County, CASE WHEN isnan(Rate) THEN NULL ELSE Rate END AS x
  FROM disease_rates WHERE County IS NOT NULL
),
top AS (SELECT County FROM v GROUP BY County ORDER BY count(*) DESC, County LIMIT 5),
m AS (
  SELECT County, count(x) AS n, avg(x) AS mean, var_pop(x) * count(x) AS m2
  FROM v WHERE County IN (SELECT County FROM top) GROUP BY County
),
gm AS (SELECT sum(n) AS big_n, count(*) AS k, sum(n * mean) / sum(n) AS grand, sum(m2) AS ssw, min(n) AS nmin FROM m),
st AS (
  SELECT gm.k - 1 AS d1, gm.big_n - gm.k AS d2, gm.ssw, gm.nmin,
         (SELECT sum(n * power(mean - gm.grand, 2)) FROM m) AS ssb
  FROM gm
),
f AS (
  SELECT d1, d2, ssw, ssb,
         CASE WHEN nmin = 0 OR d1 < 1 OR d2 < 1 THEN NULL
              WHEN ssw = 0 THEN CASE WHEN ssb > 0 THEN 'Infinity'::DOUBLE END
              ELSE (ssb / d1) / (ssw / d2) END AS f_statistic
  FROM st
)
SELECT f_statistic, CAST(d1 AS BIGINT) AS df_between, CAST(d2 AS BIGINT) AS df_within,
       CASE WHEN f_statistic IS NULL THEN NULL
            WHEN isinf(f_statistic) THEN 0.0
            ELSE power(ssw / (ssw + ssb), d2 / 2.0) * (1 + (d2 / 2.0) * (1 - ssw / (ssw + ssb))) END AS p_value
FROM f
