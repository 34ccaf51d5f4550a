SELECT admin_geography, calendar_years, week, cause_of_death, place_of_death,
       registration_or_occurrence, CAST(SUM(copies) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_versions
FROM (SELECT *, COUNT(*) AS copies FROM upd GROUP BY ALL) r
GROUP BY admin_geography, calendar_years, week, cause_of_death, place_of_death, registration_or_occurrence
HAVING COUNT(*) > 1
