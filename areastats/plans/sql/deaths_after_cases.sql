, weekly_cases AS (
  SELECT x.level, x.area, s.WC, SUM(COALESCE(c.unassigned, 0) + COALESCE(c.age60_plus, 0) + COALESCE(c.age0_59, 0)) AS cases
  FROM (SELECT DISTINCT * FROM cases WHERE areaType = 'ltla') c
  JOIN (SELECT DISTINCT WC FROM cal UNION SELECT (SELECT MAX(WC) FROM cal) + CAST(7 * k AS INTEGER) FROM generate_series(1, 99) g(k)) s
    ON c.sp_date BETWEEN s.WC AND s.WC + 6
  JOIN exw x ON x.lad = c.areaCode AND x.area <> '' GROUP BY ALL
), weekly_deaths AS (
  SELECT x.level, x.area, d.WC, SUM(COALESCE(d.v4_0, 0)) AS deaths
  FROM (SELECT r.admin_geography, r.v4_0, k.WC FROM (SELECT DISTINCT * FROM deaths) r JOIN (SELECT DISTINCT label, WC FROM cal) k ON r.week = k.label
        WHERE r.calendar_years = 2020 AND r.cause_of_death = 'covid-19' AND r.registration_or_occurrence = 'occurrences'
        UNION ALL
        SELECT r.admin_geography, r.v4_0, (SELECT MAX(WC) FROM cal) + 7 * CAST(substr(r.week, 6) AS INTEGER) FROM (SELECT DISTINCT * FROM deaths) r
        WHERE r.calendar_years = 2021 AND r.cause_of_death = 'covid-19' AND r.registration_or_occurrence = 'occurrences'
          AND regexp_matches(r.week, '^Week [0-9]{2}$')) d
  JOIN exw x ON x.lad = d.admin_geography AND x.area <> '' GROUP BY ALL
)
SELECT a.level, a.area, CAST(l.lag AS BIGINT) AS lag, COUNT(d.deaths) AS n_weeks,
       CASE WHEN COUNT(d.deaths) >= 3 AND MIN(c.cases) FILTER (d.deaths IS NOT NULL) < MAX(c.cases) FILTER (d.deaths IS NOT NULL)
                 AND MIN(d.deaths) < MAX(d.deaths) THEN corr(c.cases, d.deaths) END AS correlation
FROM (SELECT DISTINCT level, area FROM exw WHERE area <> '') a CROSS JOIN generate_series(0, 8) l(lag)
LEFT JOIN weekly_cases c ON c.level = a.level AND c.area = a.area
LEFT JOIN weekly_deaths d ON d.level = a.level AND d.area = a.area AND d.WC = c.WC + CAST(7 * l.lag AS INTEGER)
GROUP BY a.level, a.area, l.lag
