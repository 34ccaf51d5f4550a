SELECT a.level, d.day, a.area, CAST(s.val AS BIGINT) AS val
FROM (SELECT DISTINCT level, area FROM exw WHERE area <> '') a
CROSS JOIN days d
LEFT JOIN (
  SELECT x.level, c.sp_date, x.area, SUM(c.val) AS val
  FROM dcases c JOIN exw x ON c.lad = x.lad
  GROUP BY x.level, c.sp_date, x.area
) s ON s.level = a.level AND s.sp_date = d.day AND s.area = a.area
