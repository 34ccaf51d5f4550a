SELECT x.area AS hlthau, k.Week AS "Week", MIN(k.WC) AS WC, CAST(SUM(d.v4_0) AS BIGINT) AS val
FROM deaths d JOIN week_key k ON d.week = k.Week JOIN hxw x ON d.admin_geography = x.lad
WHERE d.cause_of_death = 'covid-19'
GROUP BY x.area, k.Week
