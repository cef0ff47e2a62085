-- The ten counties with the highest mean Rate, NULL means last, ties by County.
WITH m AS (
  SELECT County, avg(CASE WHEN isnan(Rate) THEN NULL ELSE Rate END) AS mean
  FROM disease_rates WHERE County IS NOT NULL GROUP BY County
)
SELECT CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, County) AS INTEGER) AS rank, County, mean
FROM m ORDER BY rank LIMIT 10
