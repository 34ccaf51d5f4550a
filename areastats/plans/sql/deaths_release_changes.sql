-- District weeks whose infection deaths by occurrence a later release changes.
SELECT *, CAST(COALESCE("after", 0) - COALESCE("before", 0) AS BIGINT) AS change FROM (
  SELECT admin_geography, calendar_years, week,
         CAST(SUM(v4_0) FILTER (side = 'old') AS BIGINT) AS "before", CAST(SUM(v4_0) FILTER (side = 'new') AS BIGINT) AS "after"
  FROM (SELECT DISTINCT 'old' AS side, * FROM deaths UNION ALL SELECT 'new', * FROM merged)
  WHERE cause_of_death = 'covid-19' AND registration_or_occurrence = 'occurrences'
  GROUP BY ALL
) WHERE "before" IS DISTINCT FROM "after"
