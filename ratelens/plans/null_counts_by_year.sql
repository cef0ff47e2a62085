-- Missing values of every column within each Year; NULL Year is its own group.
WITH g AS (
  SELECT Year, count(*) AS n,
         count(*) - count(Jurisdiction) AS c1, count(*) - count(Disease) AS c2,
         count(*) - count(County) AS c3, count(*) - count(Year) AS c4,
         count(*) - count(Sex) AS c5, count(*) - count(Cases) AS c6,
         count(*) - count(Population) AS c7,
         count(*) - count(CASE WHEN NOT isnan(Rate) THEN 1 END) AS c8,
         count(*) - count(CASE WHEN NOT isnan(Lower) THEN 1 END) AS c9,
         count(*) - count(CASE WHEN NOT isnan(Upper) THEN 1 END) AS c10,
         count(*) - count(Published) AS c11
  FROM disease_rates GROUP BY Year
)
SELECT Year, 'Jurisdiction' AS "column", n AS n_rows, c1 AS n_null FROM g
UNION ALL SELECT Year, 'Disease', n, c2 FROM g
UNION ALL SELECT Year, 'County', n, c3 FROM g
UNION ALL SELECT Year, 'Year', n, c4 FROM g
UNION ALL SELECT Year, 'Sex', n, c5 FROM g
UNION ALL SELECT Year, 'Cases', n, c6 FROM g
UNION ALL SELECT Year, 'Population', n, c7 FROM g
UNION ALL SELECT Year, 'Rate', n, c8 FROM g
UNION ALL SELECT Year, 'Lower', n, c9 FROM g
UNION ALL SELECT Year, 'Upper', n, c10 FROM g
UNION ALL SELECT Year, 'Published', n, c11 FROM g
