-- Within each disease, the ten counties with the highest mean Rate.
WITH m AS (
  SELECT Disease, County, avg(CASE WHEN isnan(Rate) THEN NULL ELSE Rate END) AS mean
  FROM disease_rates WHERE Disease IS NOT NULL AND County IS NOT NULL GROUP BY Disease, County
), r AS (
  SELECT Disease, CAST(row_number() OVER (PARTITION BY Disease ORDER BY mean DESC NULLS LAST, County) AS INTEGER) AS rank,
         County, mean FROM m
)
SELECT * FROM r WHERE rank <= 10
