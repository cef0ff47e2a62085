-- Pearson chi-square test of Sex and Disease over the full grid, Yates only when dof = 1;
-- p = Q(dof/2, statistic/2) by the series of the lower regularized gamma function.
WITH b AS (SELECT Sex, Disease FROM disease_rates WHERE Sex IS NOT NULL AND Disease IS NOT NULL),
s AS (SELECT Sex, count(*) AS rt FROM b GROUP BY Sex),
d AS (SELECT Disease, count(*) AS ct FROM b GROUP BY Disease),
c AS (SELECT Sex, Disease, count(*) AS o FROM b GROUP BY Sex, Disease),
t AS (SELECT count(*) AS n, (SELECT count(*) FROM s) AS r, (SELECT count(*) FROM d) AS k FROM b),
g AS (
  SELECT CAST(coalesce(c.o, 0) AS DOUBLE) AS o,
         CAST(s.rt AS DOUBLE) * d.ct / t.n AS e,
         (t.r - 1) * (t.k - 1) AS dof
  FROM s CROSS JOIN d CROSS JOIN t LEFT JOIN c ON c.Sex = s.Sex AND c.Disease = d.Disease
),
st AS (
  SELECT max(dof) AS dof,
         CASE WHEN max(dof) = 0 THEN 0.0
              WHEN max(dof) = 1 THEN sum(power(greatest(abs(o - e) - 0.5, 0), 2) / e)
              ELSE sum(power(o - e, 2) / e) END AS statistic
  FROM g
),
p AS (
  SELECT st.dof, st.statistic,
         CASE WHEN st.dof = 0 OR st.statistic <= 0 THEN 1.0
              ELSE greatest(0.0, 1.0 - (SELECT sum(exp(-st.statistic / 2 + (st.dof / 2.0 + j) * ln(st.statistic / 2)
                                                  - lgamma(st.dof / 2.0 + j + 1)))
                                       FROM range(0, 20000) AS rr(j))) END AS p_value
  FROM st
)
SELECT p.statistic, CAST(p.dof AS BIGINT) AS dof, p.p_value, t.n, coalesce(p.p_value < 0.05, false) AS reject_null
FROM p CROSS JOIN t
