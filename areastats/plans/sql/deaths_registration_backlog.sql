-- Infection deaths that had occurred but weren't registered yet, per England area and week.
SELECT *, CAST(SUM(occurrences - registrations) OVER (PARTITION BY level, area ORDER BY calendar_years, week) AS BIGINT) AS backlog
FROM (
  SELECT x.level, x.area, d.calendar_years, d.week,
         CAST(COALESCE(SUM(v4_0) FILTER (registration_or_occurrence = 'occurrences'), 0) AS BIGINT) AS occurrences,
         CAST(COALESCE(SUM(v4_0) FILTER (registration_or_occurrence = 'registrations'), 0) AS BIGINT) AS registrations
  FROM (SELECT DISTINCT * FROM deaths) d JOIN exw x ON d.admin_geography = x.lad
  WHERE d.cause_of_death = 'covid-19' AND d.calendar_years IS NOT NULL AND x.area <> ''
  GROUP BY ALL
)
