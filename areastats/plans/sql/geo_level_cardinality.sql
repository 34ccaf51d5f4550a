SELECT CAST(COUNT(DISTINCT COALESCE(cty, '')) AS BIGINT) AS cty,
       CAST(COUNT(DISTINCT COALESCE(ced, '')) AS BIGINT) AS ced,
       CAST(COUNT(DISTINCT COALESCE(laua, '')) AS BIGINT) AS laua,
       CAST(COUNT(DISTINCT COALESCE(ward, '')) AS BIGINT) AS ward,
       CAST(COUNT(DISTINCT COALESCE(hlthau, '')) AS BIGINT) AS hlthau,
       CAST(COUNT(DISTINCT COALESCE(nhser, '')) AS BIGINT) AS nhser,
       CAST(COUNT(DISTINCT COALESCE(ctry, '')) AS BIGINT) AS ctry,
       CAST(COUNT(DISTINCT COALESCE(rgn, '')) AS BIGINT) AS rgn,
       CAST(COUNT(DISTINCT COALESCE(pcon, '')) AS BIGINT) AS pcon,
       CAST(COUNT(DISTINCT COALESCE(eer, '')) AS BIGINT) AS eer,
       CAST(COUNT(DISTINCT COALESCE(teclec, '')) AS BIGINT) AS teclec,
       CAST(COUNT(DISTINCT COALESCE(ttwa, '')) AS BIGINT) AS ttwa,
       CAST(COUNT(DISTINCT COALESCE(pct, '')) AS BIGINT) AS pct,
       CAST(COUNT(DISTINCT COALESCE(nuts, '')) AS BIGINT) AS nuts,
       CAST(COUNT(DISTINCT COALESCE(park, '')) AS BIGINT) AS park,
       CAST(COUNT(DISTINCT COALESCE(msoa11, '')) AS BIGINT) AS msoa11,
       CAST(COUNT(DISTINCT COALESCE(ccg, '')) AS BIGINT) AS ccg,
       CAST(COUNT(DISTINCT COALESCE(bua11, '')) AS BIGINT) AS bua11,
       CAST(COUNT(DISTINCT COALESCE(ru11ind, '')) AS BIGINT) AS ru11ind,
       CAST(COUNT(DISTINCT COALESCE(lep1, '')) AS BIGINT) AS lep1,
       CAST(COUNT(DISTINCT COALESCE(lep2, '')) AS BIGINT) AS lep2,
       CAST(COUNT(DISTINCT COALESCE(pfa, '')) AS BIGINT) AS pfa,
       CAST(COUNT(DISTINCT COALESCE(calncv, '')) AS BIGINT) AS calncv,
       CAST(COUNT(DISTINCT COALESCE(stp, '')) AS BIGINT) AS stp
FROM postcode_directory
