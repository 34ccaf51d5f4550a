SELECT a.area, s.val
FROM (SELECT DISTINCT rgn19_cd AS area FROM emap WHERE rgn19_cd <> '') a
LEFT JOIN (
  SELECT x.area, CAST(SUM(o.val) AS BIGINT) AS val
  FROM dated o JOIN exw x ON o.admin_geography = x.lad
  WHERE x.level = 'rgn19_cd' AND o.cause_of_death = 'covid-19' AND o.WC = DATE '2020-04-11'
  GROUP BY x.area
) s ON a.area = s.area
