-- Daily cases of district rows per 100,000 residents of each England area.
SELECT c.level, c.area, c.day, CAST(c.cases AS BIGINT) AS cases,
       CAST(p.male + p.female AS BIGINT) AS population,
       CASE WHEN p.male + p.female <> 0 THEN (CAST(c.cases AS DOUBLE) / CAST(p.male + p.female AS DOUBLE)) * 100000 END AS rate
FROM (
  SELECT x.level, x.area, d.sp_date AS day, SUM(d.val) AS cases
  FROM dcases d JOIN exw x ON d.lad = x.lad
  GROUP BY ALL
) c LEFT JOIN (
  SELECT x.level, x.area, SUM(s.Male) AS male, SUM(s.Female) AS female
  FROM (SELECT DISTINCT * FROM sex) s JOIN exw x ON s.lad19cd = x.lad
  GROUP BY ALL
) p ON p.level = c.level AND p.area = c.area
