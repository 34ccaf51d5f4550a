-- Land areas under the newer district codes.
, newer AS (SELECT DISTINCT msoa11_cd AS msoa, lad19_cd AS lad FROM msoa_weekly_cases WHERE lad19_cd <> '')
, nearest AS (
  SELECT old, lad FROM (
    SELECT p.laua AS old, n.lad, ROW_NUMBER() OVER (PARTITION BY p.laua ORDER BY COUNT(DISTINCT n.msoa) DESC, n.lad) AS place
    FROM postcode_directory p JOIN newer n ON p.msoa11 = n.msoa WHERE n.msoa <> '' GROUP BY p.laua, n.lad
  ) WHERE place = 1
)
SELECT CASE WHEN LAD18CD IN (SELECT lad FROM newer) THEN LAD18CD ELSE COALESCE(s.lad, LAD18CD) END AS lad_cd,
       COUNT(*) AS n_older, CASE WHEN COUNT(*) = COUNT(AREALHECT) THEN SUM(AREALHECT) END AS land_hec
FROM land LEFT JOIN nearest s ON s.old = LAD18CD GROUP BY 1
