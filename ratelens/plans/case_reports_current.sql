-- The latest revision of each report, withdrawn reports removed.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY revision DESC) AS rn FROM case_reports
)
SELECT report_id, revision, Jurisdiction, County, Disease, Sex, age_years, onset_date, reported_at, status, note
FROM ranked WHERE rn = 1 AND status <> 'deleted'
