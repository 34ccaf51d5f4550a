-- Weekly infection deaths by occurrence per 100,000 residents of each England area.
SELECT d.level, d.area, d.WC AS week_start, CAST(d.deaths AS BIGINT) AS deaths,
       CAST(p.male + p.female AS BIGINT) AS population,
       CASE WHEN p.male + p.female <> 0 THEN (CAST(d.deaths AS DOUBLE) / CAST(p.male + p.female AS DOUBLE)) * 100000 END AS rate
FROM (
  SELECT x.level, x.area, c.WC, SUM(o.v4_0) AS deaths
  FROM deaths o JOIN exw x ON o.admin_geography = x.lad
  JOIN cal c ON o.week = c.label AND o.calendar_years = year(c.WC + 5)
  WHERE o.cause_of_death = 'covid-19' AND o.registration_or_occurrence = 'occurrences' AND c.WC < DATE '2020-09-22'
  GROUP BY ALL
) d LEFT JOIN (
  SELECT x.level, x.area, SUM(s.Male) AS male, SUM(s.Female) AS female
  FROM (SELECT DISTINCT * FROM sex) s JOIN exw x ON s.lad19cd = x.lad
  GROUP BY ALL
) p ON p.level = d.level AND p.area = d.area
