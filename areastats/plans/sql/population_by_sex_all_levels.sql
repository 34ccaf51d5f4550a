SELECT x.level, x.area, CAST(SUM(s.Male) AS BIGINT) AS male, CAST(SUM(s.Female) AS BIGINT) AS female
FROM sex s JOIN (
  SELECT DISTINCT 'cty' AS level, COALESCE(laua, '') AS lad, COALESCE(cty, '') AS area FROM postcode_directory
  UNION SELECT 'ced', COALESCE(laua, ''), COALESCE(ced, '') FROM postcode_directory
  UNION SELECT 'ward', COALESCE(laua, ''), COALESCE(ward, '') FROM postcode_directory
  UNION SELECT 'hlthau', COALESCE(laua, ''), COALESCE(hlthau, '') FROM postcode_directory
  UNION SELECT 'nhser', COALESCE(laua, ''), COALESCE(nhser, '') FROM postcode_directory
  UNION SELECT 'ctry', COALESCE(laua, ''), COALESCE(ctry, '') FROM postcode_directory
  UNION SELECT 'rgn', COALESCE(laua, ''), COALESCE(rgn, '') FROM postcode_directory
  UNION SELECT 'pcon', COALESCE(laua, ''), COALESCE(pcon, '') FROM postcode_directory
  UNION SELECT 'eer', COALESCE(laua, ''), COALESCE(eer, '') FROM postcode_directory
  UNION SELECT 'teclec', COALESCE(laua, ''), COALESCE(teclec, '') FROM postcode_directory
  UNION SELECT 'ttwa', COALESCE(laua, ''), COALESCE(ttwa, '') FROM postcode_directory
  UNION SELECT 'pct', COALESCE(laua, ''), COALESCE(pct, '') FROM postcode_directory
  UNION SELECT 'nuts', COALESCE(laua, ''), COALESCE(nuts, '') FROM postcode_directory
  UNION SELECT 'park', COALESCE(laua, ''), COALESCE(park, '') FROM postcode_directory
  UNION SELECT 'msoa11', COALESCE(laua, ''), COALESCE(msoa11, '') FROM postcode_directory
  UNION SELECT 'ccg', COALESCE(laua, ''), COALESCE(ccg, '') FROM postcode_directory
  UNION SELECT 'bua11', COALESCE(laua, ''), COALESCE(bua11, '') FROM postcode_directory
  UNION SELECT 'buasd11', COALESCE(laua, ''), COALESCE(buasd11, '') FROM postcode_directory
  UNION SELECT 'ru11ind', COALESCE(laua, ''), COALESCE(ru11ind, '') FROM postcode_directory
  UNION SELECT 'lep1', COALESCE(laua, ''), COALESCE(lep1, '') FROM postcode_directory
  UNION SELECT 'lep2', COALESCE(laua, ''), COALESCE(lep2, '') FROM postcode_directory
  UNION SELECT 'pfa', COALESCE(laua, ''), COALESCE(pfa, '') FROM postcode_directory
  UNION SELECT 'calncv', COALESCE(laua, ''), COALESCE(calncv, '') FROM postcode_directory
  UNION SELECT 'stp', COALESCE(laua, ''), COALESCE(stp, '') FROM postcode_directory
) x ON s.lad19cd = x.lad
GROUP BY x.level, x.area
