, olds AS (
  SELECT calendar_years AS y, week AS w, SUM(COALESCE(v4_0, 0)) AS n FROM (SELECT DISTINCT * FROM deaths)
  WHERE cause_of_death = 'covid-19' AND registration_or_occurrence = 'occurrences' AND calendar_years IS NOT NULL GROUP BY ALL
), news AS (
  SELECT admin_geography, calendar_years AS y, week AS w, SUM(COALESCE(v4_0, 0)) AS n FROM merged
  WHERE cause_of_death = 'covid-19' AND registration_or_occurrence = 'occurrences' AND calendar_years IS NOT NULL GROUP BY ALL
), places AS (
  SELECT y, w, SUM(n) AS n, row_number() OVER (ORDER BY y, w) AS place FROM news GROUP BY y, w
), lasts AS (
  SELECT MAX(p.place) AS new_last, MAX(CASE WHEN o.n IS NOT NULL THEN p.place END) AS old_last FROM places p LEFT JOIN olds o ON o.y = p.y AND o.w = p.w
), growth AS (
  SELECT old_last - p.place AS age, CASE WHEN p.n = 0 OR o.n = 0 THEN 1 ELSE p.n / o.n::DOUBLE END AS g
  FROM places p JOIN olds o ON o.y = p.y AND o.w = p.w, lasts WHERE old_last - p.place BETWEEN 0 AND 7
), factors AS (
  SELECT a.age, COALESCE(product(g.g), 1) AS factor FROM generate_series(0, 7) a(age) CROSS JOIN lasts
  LEFT JOIN growth g ON g.age = a.age OR (new_last > old_last AND g.age > a.age AND (g.age - a.age) % (new_last - old_last) = 0)
  GROUP BY a.age
)
SELECT n.admin_geography, n.y AS calendar_years, n.w AS week, CAST(n.n AS BIGINT) AS deaths, f.factor, n.n * f.factor AS expected
FROM news n JOIN places p ON p.y = n.y AND p.w = n.w CROSS JOIN lasts JOIN factors f ON f.age = new_last - p.place
