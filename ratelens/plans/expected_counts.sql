-- Observed and independence-expected counts for every Sex and Disease pair.
WITH b AS (SELECT Sex, Disease FROM disease_rates WHERE Sex IS NOT NULL AND Disease IS NOT NULL),
s AS (SELECT Sex, count(*) AS rt FROM b GROUP BY Sex),
d AS (SELECT Disease, count(*) AS ct FROM b GROUP BY Disease),
c AS (SELECT Sex, Disease, count(*) AS o FROM b GROUP BY Sex, Disease),
t AS (SELECT count(*) AS n FROM b)
SELECT s.Sex, d.Disease, CAST(coalesce(c.o, 0) AS BIGINT) AS observed,
       CAST(s.rt AS DOUBLE) * CAST(d.ct AS DOUBLE) / CAST(t.n AS DOUBLE) AS expected
FROM s CROSS JOIN d CROSS JOIN t LEFT JOIN c ON c.Sex = s.Sex AND c.Disease = d.Disease
