-- Observed and expected cases per county and disease, expected from the jurisdiction's stratum rates.
WITH r AS (
  SELECT * FROM disease_rates
  WHERE Sex IN ('Female', 'Male') AND County IS NOT NULL AND County <> 'Statewide'
    AND Disease IS NOT NULL AND Year IS NOT NULL AND Cases IS NOT NULL AND Population IS NOT NULL
),
ref AS (
  SELECT Jurisdiction, Disease, Year, Sex,
         CASE WHEN sum(Population) <> 0 THEN CAST(sum(Cases) AS DOUBLE) / sum(Population) END AS rate
  FROM r GROUP BY Jurisdiction, Disease, Year, Sex
),
o AS (
  SELECT r.Jurisdiction, r.County, r.Disease, CAST(sum(r.Cases) AS BIGINT) AS observed,
         sum(r.Population * ref.rate) AS expected
  FROM r JOIN ref USING (Jurisdiction, Disease, Year, Sex)
  GROUP BY r.Jurisdiction, r.County, r.Disease
)
SELECT Jurisdiction, County, Disease, observed, expected,
       CASE WHEN expected <> 0 THEN observed / expected END AS sir
FROM o
