-- Residents of every postcode-based area, each district's divided by its live postcodes.
, live AS (
  SELECT DISTINCT * FROM postcode_directory WHERE COALESCE(doterm, '') = ''
), long AS (
  SELECT 'cty' AS level, laua AS lad, COALESCE(cty, '') AS area FROM live
  UNION ALL
  SELECT 'ced' AS level, laua AS lad, COALESCE(ced, '') AS area FROM live
  UNION ALL
  SELECT 'ward' AS level, laua AS lad, COALESCE(ward, '') AS area FROM live
  UNION ALL
  SELECT 'hlthau' AS level, laua AS lad, COALESCE(hlthau, '') AS area FROM live
  UNION ALL
  SELECT 'nhser' AS level, laua AS lad, COALESCE(nhser, '') AS area FROM live
  UNION ALL
  SELECT 'ctry' AS level, laua AS lad, COALESCE(ctry, '') AS area FROM live
  UNION ALL
  SELECT 'rgn' AS level, laua AS lad, COALESCE(rgn, '') AS area FROM live
  UNION ALL
  SELECT 'pcon' AS level, laua AS lad, COALESCE(pcon, '') AS area FROM live
  UNION ALL
  SELECT 'eer' AS level, laua AS lad, COALESCE(eer, '') AS area FROM live
  UNION ALL
  SELECT 'teclec' AS level, laua AS lad, COALESCE(teclec, '') AS area FROM live
  UNION ALL
  SELECT 'ttwa' AS level, laua AS lad, COALESCE(ttwa, '') AS area FROM live
  UNION ALL
  SELECT 'pct' AS level, laua AS lad, COALESCE(pct, '') AS area FROM live
  UNION ALL
  SELECT 'nuts' AS level, laua AS lad, COALESCE(nuts, '') AS area FROM live
  UNION ALL
  SELECT 'park' AS level, laua AS lad, COALESCE(park, '') AS area FROM live
  UNION ALL
  SELECT 'msoa11' AS level, laua AS lad, COALESCE(msoa11, '') AS area FROM live
  UNION ALL
  SELECT 'ccg' AS level, laua AS lad, COALESCE(ccg, '') AS area FROM live
  UNION ALL
  SELECT 'bua11' AS level, laua AS lad, COALESCE(bua11, '') AS area FROM live
  UNION ALL
  SELECT 'buasd11' AS level, laua AS lad, COALESCE(buasd11, '') AS area FROM live
  UNION ALL
  SELECT 'ru11ind' AS level, laua AS lad, COALESCE(ru11ind, '') AS area FROM live
  UNION ALL
  SELECT 'lep1' AS level, laua AS lad, COALESCE(lep1, '') AS area FROM live
  UNION ALL
  SELECT 'lep2' AS level, laua AS lad, COALESCE(lep2, '') AS area FROM live
  UNION ALL
  SELECT 'pfa' AS level, laua AS lad, COALESCE(pfa, '') AS area FROM live
  UNION ALL
  SELECT 'calncv' AS level, laua AS lad, COALESCE(calncv, '') AS area FROM live
  UNION ALL
  SELECT 'stp' AS level, laua AS lad, COALESCE(stp, '') AS area FROM live
), residents AS (
  SELECT DISTINCT lad19cd AS lad, Male + Female AS n FROM sex WHERE Male + Female IS NOT NULL
), counts AS (
  SELECT level, lad, area, COUNT(*) AS n_here FROM long GROUP BY ALL
), shares AS (
  SELECT level, lad, area, n_here::DOUBLE / SUM(n_here) OVER (PARTITION BY level, lad) AS share FROM counts
)
SELECT level, area, SUM(n * share) AS residents FROM shares JOIN residents USING (lad) GROUP BY ALL
