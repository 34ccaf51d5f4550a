SELECT a.area, s.val
FROM (SELECT DISTINCT rgn19_cd AS area FROM emap WHERE rgn19_cd <> '') a
LEFT JOIN (
  SELECT x.area, CAST(SUM(d.val) AS BIGINT) AS val
  FROM dcases d JOIN exw x ON d.lad = x.lad
  WHERE x.level = 'rgn19_cd' AND d.sp_date = DATE '2020-11-10'
  GROUP BY x.area
) s ON a.area = s.area
