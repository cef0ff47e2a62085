-- Current reports per Disease, ten-year age band and Sex.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY revision DESC) AS rn FROM case_reports
), cur AS (SELECT * FROM ranked WHERE rn = 1 AND status <> 'deleted')
SELECT Disease, CAST(floor(age_years / 10) * 10 AS INTEGER) AS age_band, Sex, count(*) AS n
FROM cur GROUP BY Disease, CAST(floor(age_years / 10) * 10 AS INTEGER), Sex
