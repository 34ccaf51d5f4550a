SELECT a.level, m.mode, w.WC AS week_start, a.area, CAST(s.val AS BIGINT) AS val
FROM (SELECT DISTINCT level, area FROM exw WHERE area <> '') a
CROSS JOIN modes m CROSS JOIN weeks w
LEFT JOIN (
  SELECT x.level, m.mode, o.WC, x.area, SUM(o.val) AS val
  FROM dated o JOIN exw x ON o.admin_geography = x.lad
  JOIN modes m ON m.mode = 'all' OR (m.mode = 'hospital' AND o.place_of_death = 'hospital')
               OR (m.mode = 'non_hospital' AND o.place_of_death <> 'hospital')
  WHERE o.cause_of_death = 'covid-19'
  GROUP BY x.level, m.mode, o.WC, x.area
) s ON s.level = a.level AND s.mode = m.mode AND s.WC = w.WC AND s.area = a.area
