, days_once AS (
  SELECT areaCode AS lad, sp_date, SUM(COALESCE(unassigned, 0) + COALESCE(age60_plus, 0) + COALESCE(age0_59, 0)) AS val
  FROM (SELECT DISTINCT * FROM cases WHERE areaType = 'ltla' AND sp_date IS NOT NULL) GROUP BY ALL
), area_days AS (
  SELECT x.level, x.area, d.sp_date AS day, SUM(d.val) AS val
  FROM days_once d JOIN exw x ON x.lad = d.lad WHERE x.area <> '' AND x.lad <> '' GROUP BY ALL
), every_day AS (
  SELECT level, area, CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM area_days GROUP BY level, area
), weekly AS (
  SELECT e.level, e.area, e.day, COALESCE(MAX(CASE WHEN a.day = e.day THEN a.val END), 0) AS val, COALESCE(SUM(a.val), 0) AS total
  FROM every_day e LEFT JOIN area_days a ON a.level = e.level AND a.area = e.area AND a.day BETWEEN e.day - 6 AND e.day
  GROUP BY e.level, e.area, e.day
), high AS (
  SELECT *, day - LAG(day) OVER (PARTITION BY level, area ORDER BY day) AS gap
  FROM (SELECT *, MAX(total) OVER (PARTITION BY level, area) AS top FROM weekly) WHERE total > 0 AND total * 10 >= top
), numbered AS (
  SELECT *, SUM(CASE WHEN gap IS NULL OR gap > 14 THEN 1 ELSE 0 END) OVER (PARTITION BY level, area ORDER BY day) AS wave FROM high
), waves AS (
  SELECT level, area, wave, MIN(day) AS start_day, MAX(day) AS end_day, MAX(total) AS peak FROM numbered GROUP BY ALL
)
SELECT w.level, w.area, w.start_day,
       (SELECT MIN(n.day) FROM numbered n WHERE n.level = w.level AND n.area = w.area AND n.wave = w.wave AND n.total = w.peak) AS peak_day,
       w.end_day, CAST(w.peak AS BIGINT) AS peak_cases,
       CAST((SELECT SUM(a.val) FROM area_days a WHERE a.level = w.level AND a.area = w.area AND a.day BETWEEN w.start_day AND w.end_day) AS BIGINT) AS cases
FROM waves w
