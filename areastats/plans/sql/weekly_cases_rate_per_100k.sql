-- Cases of district rows per 100,000 residents of each England area in each calendar week.
SELECT c.level, c.area, c.week_start, CAST(c.cases AS BIGINT) AS cases,
       CAST(p.male + p.female AS BIGINT) AS population,
       CASE WHEN p.male + p.female <> 0 THEN (CAST(c.cases AS DOUBLE) / CAST(p.male + p.female AS DOUBLE)) * 100000 END AS rate
FROM (
  SELECT x.level, x.area, w.WC AS week_start, SUM(d.val) AS cases
  FROM dcases d
  JOIN (
    SELECT DISTINCT WC, day FROM (
      SELECT WC, CAST(unnest(generate_series(WC, WE, INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT DISTINCT WC, WE FROM cal WHERE WC IS NOT NULL AND WE IS NOT NULL AND WC <= WE)
      UNION ALL
      -- Weeks go on after the calendar's last one.
      SELECT l.WC + 7 * k, CAST(l.WC + 7 * k + i AS DATE)
      FROM (SELECT WC FROM cal WHERE WC <= WE ORDER BY WE DESC, WC DESC LIMIT 1) l,
           (SELECT CAST(unnest(range(1, 520)) AS INTEGER) AS k), (SELECT CAST(unnest(range(7)) AS INTEGER) AS i)
    )
  ) w ON d.sp_date = w.day
  JOIN exw x ON d.lad = x.lad
  GROUP BY ALL
) c LEFT JOIN (
  SELECT x.level, x.area, SUM(s.Male) AS male, SUM(s.Female) AS female
  FROM (SELECT DISTINCT * FROM sex) s JOIN exw x ON s.lad19cd = x.lad
  GROUP BY ALL
) p ON p.level = c.level AND p.area = c.area
