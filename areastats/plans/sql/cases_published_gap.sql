-- Published cases of upper tiers and regions against the sums of their districts, per day.
, once AS (
  SELECT areaType, areaCode, sp_date AS day,
         COALESCE(unassigned, 0) + COALESCE(age60_plus, 0) + COALESCE(age0_59, 0) AS n
  FROM (SELECT DISTINCT * FROM cases) WHERE sp_date IS NOT NULL
), pairs AS (
  SELECT DISTINCT 'utla' AS level, utla19_cd AS area, lad19_cd AS lad FROM emap WHERE utla19_cd <> ''
  UNION SELECT DISTINCT 'region', rgn19_cd, lad19_cd FROM emap WHERE rgn19_cd <> ''
), published AS (
  SELECT areaType AS level, areaCode AS area, day, SUM(n) AS published
  FROM once WHERE (areaType, areaCode) IN (SELECT (level, area) FROM pairs) GROUP BY ALL
), districts AS (
  SELECT p.level, p.area, o.day, SUM(o.n) AS districts, COUNT(DISTINCT p.lad) AS heard
  FROM once o JOIN pairs p ON o.areaType = 'ltla' AND o.areaCode = p.lad AND p.lad <> '' GROUP BY ALL
)
SELECT level, area, day, CAST(published AS BIGINT) AS published, CAST(districts AS BIGINT) AS districts,
       (SELECT COUNT(*) FROM pairs q WHERE q.level = j.level AND q.area = j.area AND q.lad <> '') - COALESCE(heard, 0) AS n_silent,
       CAST(published - districts AS BIGINT) AS gap
FROM (SELECT * FROM published FULL JOIN districts USING (level, area, day)) j
