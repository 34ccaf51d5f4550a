SELECT 'lad_population_gender' AS name, CAST(COUNT(*) AS BIGINT) AS rows FROM sex
UNION ALL SELECT 'lad_population_age', COUNT(*) FROM ages
UNION ALL SELECT 'sam_lad', COUNT(*) FROM land
UNION ALL SELECT 'weekly_deaths', COUNT(*) FROM deaths
UNION ALL SELECT 'daily_cases', COUNT(*) FROM cases
UNION ALL SELECT 'spatial_map_sm', COUNT(*) FROM (SELECT DISTINCT COALESCE(cty, ''), COALESCE(ced, ''), COALESCE(laua, ''), COALESCE(ward, ''), COALESCE(hlthau, ''), COALESCE(nhser, ''), COALESCE(ctry, ''), COALESCE(rgn, ''), COALESCE(pcon, ''), COALESCE(eer, ''), COALESCE(teclec, ''), COALESCE(ttwa, ''), COALESCE(pct, ''), COALESCE(nuts, ''), COALESCE(park, ''), COALESCE(msoa11, ''), COALESCE(ccg, ''), COALESCE(bua11, ''), COALESCE(buasd11, ''), COALESCE(ru11ind, ''), COALESCE(lep1, ''), COALESCE(lep2, ''), COALESCE(pfa, ''), COALESCE(calncv, ''), COALESCE(stp, '') FROM postcode_directory) m
UNION ALL SELECT 'week_key_view', COUNT(*) FROM cal
UNION ALL SELECT 'spatial_map_england_view', COUNT(*) FROM emap6
UNION ALL SELECT 'weekly_deaths_view', COUNT(*) FROM dated
UNION ALL SELECT 'daily_cases_view', COUNT(*) FROM dcases
UNION ALL SELECT 'spatial_map_england_view2', COUNT(DISTINCT lad19_cd) FROM emap6
  WHERE lad19_cd IN (SELECT laua FROM postcode_directory WHERE laua IS NOT NULL)
