SELECT x.area AS hlthau, d.week, CAST(SUM(d.v4_0) AS BIGINT) AS val
FROM deaths d JOIN hxw x ON d.admin_geography = x.lad
WHERE d.cause_of_death = 'covid-19'
GROUP BY x.area, d.week
