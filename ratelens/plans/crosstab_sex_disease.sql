-- Row counts for every Sex and Disease pair, zero-filled over the full grid of levels.
WITH b AS (SELECT Sex, Disease FROM disease_rates WHERE Sex IS NOT NULL AND Disease IS NOT NULL),
s AS (SELECT DISTINCT Sex FROM b),
d AS (SELECT DISTINCT Disease FROM b),
c AS (SELECT Sex, Disease, count(*) AS o FROM b GROUP BY Sex, Disease)
SELECT s.Sex, d.Disease, CAST(coalesce(c.o, 0) AS BIGINT) AS observed
FROM s CROSS JOIN d LEFT JOIN c ON c.Sex = s.Sex AND c.Disease = d.Disease
