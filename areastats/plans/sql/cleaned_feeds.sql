-- Cleaned feeds and crosswalks shared by the statements in this folder (DuckDB).
-- Numbers: commas and outer white space removed, then only an optional minus sign and digits
-- count; dates must be real calendar days; null codes read as ''.
sex AS (
  SELECT lad19cd, lad19nm, CASE WHEN regexp_matches(regexp_replace(replace(bng_e, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(bng_e, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS bng_e, CASE WHEN regexp_matches(regexp_replace(replace(bng_n, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(bng_n, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS bng_n,
         CASE WHEN regexp_matches(regexp_replace(replace(Male, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(Male, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS Male, CASE WHEN regexp_matches(regexp_replace(replace(Female, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(Female, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS Female
  FROM district_sex_population WHERE lad19cd IS DISTINCT FROM 'lad19cd'
),
ages AS (
  SELECT lad19cd, CASE WHEN regexp_matches(regexp_replace(replace(age, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(age, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS age, CASE WHEN regexp_matches(regexp_replace(replace(val, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(val, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS val
  FROM district_age_population WHERE lad19cd IS DISTINCT FROM 'lad19cd'
),
land AS (
  SELECT LAD18CD, LAD18NM, CASE WHEN regexp_matches(regexp_replace(AREAEHECT, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(AREAEHECT, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS AREAEHECT, CASE WHEN regexp_matches(regexp_replace(AREACHECT, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(AREACHECT, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS AREACHECT,
         CASE WHEN regexp_matches(regexp_replace(AREAIHECT, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(AREAIHECT, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS AREAIHECT, CASE WHEN regexp_matches(regexp_replace(AREALHECT, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(AREALHECT, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS AREALHECT
  FROM district_land_area
),
deaths AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(replace(v4_0, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(v4_0, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS v4_0, CASE WHEN regexp_matches(regexp_replace(replace(calendar_years, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(calendar_years, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS calendar_years, CASE WHEN regexp_matches(regexp_replace(replace(time, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(time, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS time,
       admin_geography, geography, week_number, week, cause_of_death, causeofdeath, place_of_death, placeofdeath, registration_or_occurrence, registrationoroccurrence
  FROM weekly_deaths_feed
),
upd AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(replace(v4_0, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(v4_0, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS v4_0, CASE WHEN regexp_matches(regexp_replace(replace(calendar_years, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(calendar_years, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS calendar_years, CASE WHEN regexp_matches(regexp_replace(replace(time, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(time, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS time,
       admin_geography, geography, week_number, week, cause_of_death, causeofdeath, place_of_death, placeofdeath, registration_or_occurrence, registrationoroccurrence
  FROM weekly_deaths_update
),
cases AS (
  SELECT areaCode, areaName, areaType, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date AS DATE) END AS sp_date,
         CASE WHEN regexp_matches(regexp_replace(replace(unassigned, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(unassigned, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS unassigned, CASE WHEN regexp_matches(regexp_replace(replace(cases_60_plus, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(cases_60_plus, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS age60_plus,
         CASE WHEN regexp_matches(regexp_replace(replace(cases_0_59, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(cases_0_59, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS age0_59
  FROM daily_cases_feed
),
cal AS (
  SELECT DISTINCT Week AS label, CASE WHEN regexp_matches((substr(WC, 7) || '-' || substr(WC, 4, 2) || '-' || substr(WC, 1, 2)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST((substr(WC, 7) || '-' || substr(WC, 4, 2) || '-' || substr(WC, 1, 2)) AS DATE) END AS WC, CASE WHEN regexp_matches((substr(WE, 7) || '-' || substr(WE, 4, 2) || '-' || substr(WE, 1, 2)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST((substr(WE, 7) || '-' || substr(WE, 4, 2) || '-' || substr(WE, 1, 2)) AS DATE) END AS WE FROM week_key
),
dated AS (
  SELECT d.week, c.WC, d.admin_geography, d.geography, d.cause_of_death, d.place_of_death, d.v4_0 AS val
  FROM deaths d JOIN cal c ON d.week = c.label
  WHERE d.registration_or_occurrence = 'occurrences'
),
dcases AS (
  SELECT areaCode AS lad, sp_date,
         CAST(SUM(COALESCE(unassigned, 0) + COALESCE(age60_plus, 0) + COALESCE(age0_59, 0)) AS BIGINT) AS val
  FROM cases WHERE areaType = 'ltla' GROUP BY areaCode, sp_date
),
emap AS (
  SELECT DISTINCT COALESCE(rgn19_cd, '') AS rgn19_cd, COALESCE(utla19_cd, '') AS utla19_cd,
         COALESCE(lad19_cd, '') AS lad19_cd
  FROM msoa_weekly_cases
),
emap6 AS (
  SELECT DISTINCT COALESCE(rgn19_cd, '') AS rgn19_cd, COALESCE(rgn19_nm, '') AS rgn19_nm,
         COALESCE(utla19_cd, '') AS utla19_cd, COALESCE(utla19_nm, '') AS utla19_nm,
         COALESCE(lad19_cd, '') AS lad19_cd, COALESCE(lad19_nm, '') AS lad19_nm
  FROM msoa_weekly_cases
),
exw AS (
  SELECT 'rgn19_cd' AS level, lad19_cd AS lad, rgn19_cd AS area FROM emap
  UNION SELECT 'utla19_cd', lad19_cd, utla19_cd FROM emap
  UNION SELECT 'lad19_cd', lad19_cd, lad19_cd FROM emap
),
pxw AS (
  SELECT 'hlthau' AS level, COALESCE(laua, '') AS lad, COALESCE(hlthau, '') AS area FROM postcode_directory
  UNION SELECT 'pct', COALESCE(laua, ''), COALESCE(pct, '') FROM postcode_directory
  UNION SELECT 'laua', COALESCE(laua, ''), COALESCE(laua, '') FROM postcode_directory
),
hxw AS (
  SELECT DISTINCT COALESCE(laua, '') AS lad, COALESCE(hlthau, '') AS area FROM postcode_directory
),
upd_rows AS (
  SELECT DISTINCT * FROM upd
),
upd_conflicts AS (
  SELECT admin_geography, calendar_years, week, cause_of_death, place_of_death, registration_or_occurrence FROM upd_rows GROUP BY ALL HAVING COUNT(*) > 1
),
upd_good AS (
  SELECT * FROM upd_rows u
  WHERE NOT EXISTS (SELECT 1 FROM upd_conflicts c WHERE c.admin_geography IS NOT DISTINCT FROM u.admin_geography AND c.calendar_years IS NOT DISTINCT FROM u.calendar_years AND c.week IS NOT DISTINCT FROM u.week AND c.cause_of_death IS NOT DISTINCT FROM u.cause_of_death AND c.place_of_death IS NOT DISTINCT FROM u.place_of_death AND c.registration_or_occurrence IS NOT DISTINCT FROM u.registration_or_occurrence)
),
merged AS (
  SELECT * FROM (SELECT DISTINCT * FROM deaths) b
  WHERE NOT EXISTS (SELECT 1 FROM upd_good g WHERE g.admin_geography IS NOT DISTINCT FROM b.admin_geography AND g.calendar_years IS NOT DISTINCT FROM b.calendar_years AND g.week IS NOT DISTINCT FROM b.week AND g.cause_of_death IS NOT DISTINCT FROM b.cause_of_death AND g.place_of_death IS NOT DISTINCT FROM b.place_of_death AND g.registration_or_occurrence IS NOT DISTINCT FROM b.registration_or_occurrence)
  UNION ALL
  SELECT * FROM upd_good
),
merged_dated AS (
  SELECT d.week, c.WC, d.admin_geography, d.cause_of_death, d.place_of_death, d.v4_0 AS val
  FROM merged d JOIN cal c ON d.week = c.label
  WHERE d.registration_or_occurrence = 'occurrences'
),
modes AS (
  SELECT * FROM (VALUES ('all'), ('hospital'), ('non_hospital')) m(mode)
),
weeks AS (
  SELECT DISTINCT WC FROM cal WHERE WC < DATE '2020-09-22'
),
days AS (
  SELECT DISTINCT sp_date AS day FROM cases WHERE sp_date IS NOT NULL
)
