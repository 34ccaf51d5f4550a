SELECT p.level, p.area, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_ages, COALESCE(c.n, 0) = 91 AS complete
FROM (
  SELECT DISTINCT x.level, x.area
  FROM sex s JOIN land l ON s.lad19cd = l.LAD18CD JOIN exw x ON s.lad19cd = x.lad
) p
LEFT JOIN (
  SELECT x.level, x.area, COUNT(DISTINCT a.age) AS n
  FROM ages a JOIN exw x ON a.lad19cd = x.lad
  WHERE a.age IS NOT NULL
  GROUP BY x.level, x.area
) c ON p.level = c.level AND p.area = c.area
