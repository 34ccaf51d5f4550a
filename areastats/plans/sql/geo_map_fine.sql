SELECT DISTINCT COALESCE(oa11, '') AS oa11,
       COALESCE(cty, '') AS cty,
       COALESCE(ced, '') AS ced,
       COALESCE(laua, '') AS laua,
       COALESCE(ward, '') AS ward,
       COALESCE(hlthau, '') AS hlthau,
       COALESCE(nhser, '') AS nhser,
       COALESCE(ctry, '') AS ctry,
       COALESCE(rgn, '') AS rgn,
       COALESCE(pcon, '') AS pcon,
       COALESCE(eer, '') AS eer,
       COALESCE(teclec, '') AS teclec,
       COALESCE(ttwa, '') AS ttwa,
       COALESCE(pct, '') AS pct,
       COALESCE(nuts, '') AS nuts,
       COALESCE(park, '') AS park,
       COALESCE(lsoa11, '') AS lsoa11,
       COALESCE(msoa11, '') AS msoa11,
       COALESCE(wz11, '') AS wz11,
       COALESCE(ccg, '') AS ccg,
       COALESCE(bua11, '') AS bua11,
       COALESCE(buasd11, '') AS buasd11,
       COALESCE(ru11ind, '') AS ru11ind,
       COALESCE(oac11, '') AS oac11,
       COALESCE(lep1, '') AS lep1,
       COALESCE(lep2, '') AS lep2,
       COALESCE(pfa, '') AS pfa,
       COALESCE(imd, '') AS imd,
       COALESCE(calncv, '') AS calncv,
       COALESCE(stp, '') AS stp
FROM postcode_directory
