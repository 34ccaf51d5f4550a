, people AS (
  SELECT x.level, x.area, a.age, SUM(a.val) AS n
  FROM (SELECT DISTINCT * FROM ages WHERE age IS NOT NULL AND val >= 1) a JOIN exw x ON x.lad = a.lad19cd
  WHERE x.area <> '' GROUP BY ALL
), totals AS (
  SELECT *, SUM(n) OVER (PARTITION BY level, area) AS everyone,
         COALESCE(SUM(n) OVER (PARTITION BY level, area ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS younger
  FROM people
)
SELECT level, area, CAST(everyone AS BIGINT) AS residents,
       CASE WHEN age >= 90 THEN 90.0::DOUBLE ELSE age + (everyone / 2.0::DOUBLE - younger) / n END AS median_age
FROM totals WHERE younger * 2 < everyone AND (younger + n) * 2 >= everyone
