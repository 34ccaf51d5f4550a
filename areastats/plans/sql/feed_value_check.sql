-- Readable, blank and unreadable numbers and dates of every feed.
, vals AS (
  SELECT 'district_sex_population' AS feed, 'bng_e' AS column_name, trim(COALESCE(bng_e, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(bng_e, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(bng_e, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM district_sex_population WHERE lad19cd IS DISTINCT FROM 'lad19cd'
  UNION ALL
  SELECT 'district_sex_population' AS feed, 'bng_n' AS column_name, trim(COALESCE(bng_n, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(bng_n, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(bng_n, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM district_sex_population WHERE lad19cd IS DISTINCT FROM 'lad19cd'
  UNION ALL
  SELECT 'district_sex_population' AS feed, 'Male' AS column_name, trim(COALESCE(Male, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(Male, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(Male, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM district_sex_population WHERE lad19cd IS DISTINCT FROM 'lad19cd'
  UNION ALL
  SELECT 'district_sex_population' AS feed, 'Female' AS column_name, trim(COALESCE(Female, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(Female, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(Female, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM district_sex_population WHERE lad19cd IS DISTINCT FROM 'lad19cd'
  UNION ALL
  SELECT 'district_age_population' AS feed, 'age' AS column_name, trim(COALESCE(age, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(age, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(age, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM district_age_population WHERE lad19cd IS DISTINCT FROM 'lad19cd'
  UNION ALL
  SELECT 'district_age_population' AS feed, 'val' AS column_name, trim(COALESCE(val, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(val, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(val, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM district_age_population WHERE lad19cd IS DISTINCT FROM 'lad19cd'
  UNION ALL
  SELECT 'district_land_area' AS feed, 'AREAEHECT' AS column_name, trim(COALESCE(AREAEHECT, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(AREAEHECT, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), FALSE) AS readable
  FROM district_land_area
  UNION ALL
  SELECT 'district_land_area' AS feed, 'AREACHECT' AS column_name, trim(COALESCE(AREACHECT, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(AREACHECT, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), FALSE) AS readable
  FROM district_land_area
  UNION ALL
  SELECT 'district_land_area' AS feed, 'AREAIHECT' AS column_name, trim(COALESCE(AREAIHECT, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(AREAIHECT, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), FALSE) AS readable
  FROM district_land_area
  UNION ALL
  SELECT 'district_land_area' AS feed, 'AREALHECT' AS column_name, trim(COALESCE(AREALHECT, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(AREALHECT, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), FALSE) AS readable
  FROM district_land_area
  UNION ALL
  SELECT 'weekly_deaths_feed' AS feed, 'v4_0' AS column_name, trim(COALESCE(v4_0, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(v4_0, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(v4_0, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM weekly_deaths_feed
  UNION ALL
  SELECT 'weekly_deaths_feed' AS feed, 'calendar_years' AS column_name, trim(COALESCE(calendar_years, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(calendar_years, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(calendar_years, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM weekly_deaths_feed
  UNION ALL
  SELECT 'weekly_deaths_feed' AS feed, 'time' AS column_name, trim(COALESCE(time, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(time, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(time, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM weekly_deaths_feed
  UNION ALL
  SELECT 'weekly_deaths_update' AS feed, 'v4_0' AS column_name, trim(COALESCE(v4_0, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(v4_0, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(v4_0, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM weekly_deaths_update
  UNION ALL
  SELECT 'weekly_deaths_update' AS feed, 'calendar_years' AS column_name, trim(COALESCE(calendar_years, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(calendar_years, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(calendar_years, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM weekly_deaths_update
  UNION ALL
  SELECT 'weekly_deaths_update' AS feed, 'time' AS column_name, trim(COALESCE(time, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(time, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(time, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM weekly_deaths_update
  UNION ALL
  SELECT 'daily_cases_feed' AS feed, 'date' AS column_name, trim(COALESCE(date, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(date AS DATE) IS NOT NULL, FALSE) AS readable
  FROM daily_cases_feed
  UNION ALL
  SELECT 'daily_cases_feed' AS feed, 'unassigned' AS column_name, trim(COALESCE(unassigned, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(unassigned, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(unassigned, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM daily_cases_feed
  UNION ALL
  SELECT 'daily_cases_feed' AS feed, 'cases_60_plus' AS column_name, trim(COALESCE(cases_60_plus, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(cases_60_plus, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(cases_60_plus, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM daily_cases_feed
  UNION ALL
  SELECT 'daily_cases_feed' AS feed, 'cases_0_59' AS column_name, trim(COALESCE(cases_0_59, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(regexp_matches(trim(replace(cases_0_59, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^-?[0-9]+$') AND TRY_CAST(trim(replace(cases_0_59, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL, FALSE) AS readable
  FROM daily_cases_feed
  UNION ALL
  SELECT 'week_key' AS feed, 'WC' AS column_name, trim(COALESCE(WC, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(TRY_CAST(substr(WC, 7) || '-' || substr(WC, 4, 2) || '-' || substr(WC, 1, 2) AS DATE) IS NOT NULL, FALSE) AS readable
  FROM week_key
  UNION ALL
  SELECT 'week_key' AS feed, 'WE' AS column_name, trim(COALESCE(WE, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank,
         COALESCE(TRY_CAST(substr(WE, 7) || '-' || substr(WE, 4, 2) || '-' || substr(WE, 1, 2) AS DATE) IS NOT NULL, FALSE) AS readable
  FROM week_key
)
SELECT feed, column_name, COUNT(*) FILTER (readable) AS readable, COUNT(*) FILTER (blank) AS blank,
       COUNT(*) FILTER (NOT readable AND NOT blank) AS unreadable
FROM vals GROUP BY ALL
