-- Weekly small-area cases per region, upper tier and district: a blank cell is withheld (fewer than 3).
SELECT l.level,
       CASE l.level WHEN 'rgn19_cd' THEN u.rgn19_cd WHEN 'utla19_cd' THEN u.utla19_cd ELSE u.lad19_cd END AS area,
       u.week,
       CAST(COALESCE(SUM(u.cases), 0) AS BIGINT) AS cases,
       CAST(COUNT(*) FILTER (WHERE u.cases IS NULL) AS BIGINT) AS withheld,
       CAST(COALESCE(SUM(u.cases), 0) + 2 * COUNT(*) FILTER (WHERE u.cases IS NULL) AS BIGINT) AS cases_max,
       CAST(COUNT(*) AS BIGINT) AS small_areas
FROM (
  SELECT COALESCE(rgn19_cd, '') AS rgn19_cd, COALESCE(utla19_cd, '') AS utla19_cd,
         COALESCE(lad19_cd, '') AS lad19_cd, CAST(substr(wk, 4) AS INTEGER) AS week,
         CASE WHEN regexp_matches(regexp_replace(replace(v, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(replace(v, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS cases
  FROM (SELECT rgn19_cd, utla19_cd, lad19_cd, COLUMNS('^wk_[0-9]+$') FROM msoa_weekly_cases) src
       UNPIVOT INCLUDE NULLS (v FOR wk IN (COLUMNS('^wk_[0-9]+$')))
) u CROSS JOIN (VALUES ('rgn19_cd'), ('utla19_cd'), ('lad19_cd')) l(level)
GROUP BY ALL
