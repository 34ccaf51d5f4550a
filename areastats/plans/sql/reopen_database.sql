-- Residents, land, deaths and cases of every England district.
SELECT e.lad19_cd, COALESCE(MIN(e.lad19_nm) FILTER (e.lad19_nm <> ''), '') AS lad19_nm,
       (SELECT ANY_VALUE(s.Male + s.Female) FROM sex s WHERE s.lad19cd = e.lad19_cd) AS residents,
       (SELECT ANY_VALUE(l.AREALHECT) FROM land l WHERE l.LAD18CD = e.lad19_cd) AS land_hec,
       (SELECT CAST(SUM(d.val) AS BIGINT) FROM dated d WHERE d.admin_geography = e.lad19_cd AND d.cause_of_death = 'covid-19') AS deaths,
       (SELECT CAST(SUM(c.val) AS BIGINT) FROM dcases c WHERE c.lad = e.lad19_cd) AS cases
FROM emap6 e WHERE e.lad19_cd <> '' GROUP BY e.lad19_cd
