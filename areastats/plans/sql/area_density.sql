SELECT area, CAST(m + f AS DOUBLE) / NULLIF(h, 0) AS density
FROM (
  SELECT x.area, SUM(s.Male) AS m, SUM(s.Female) AS f, SUM(l.AREALHECT) AS h,
         SUM(s.bng_e * l.AREALHECT) AS e, SUM(s.bng_n * l.AREALHECT) AS n
  FROM sex s JOIN land l ON s.lad19cd = l.LAD18CD JOIN exw x ON s.lad19cd = x.lad
  WHERE x.level = 'utla19_cd'
  GROUP BY x.area
) t
