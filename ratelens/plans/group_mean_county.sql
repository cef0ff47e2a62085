-- Unweighted mean Rate per County.
SELECT County, avg(CASE WHEN isnan(Rate) THEN NULL ELSE Rate END) AS mean
FROM disease_rates WHERE County IS NOT NULL GROUP BY County
