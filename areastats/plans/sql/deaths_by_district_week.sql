SELECT d.admin_geography, k.Week AS "Week", MIN(k.WC) AS WC, CAST(SUM(d.v4_0) AS BIGINT) AS val
FROM deaths d JOIN week_key k ON d.week = k.Week
WHERE d.cause_of_death = 'covid-19'
GROUP BY d.admin_geography, k.Week
