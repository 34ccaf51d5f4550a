SELECT 'sex_population' AS source, COALESCE(lad19cd, '') AS code, 'no_england_map' AS reason
FROM sex WHERE COALESCE(lad19cd, '') NOT IN (SELECT lad19_cd FROM emap)
UNION
SELECT 'sex_population', COALESCE(lad19cd, ''), 'no_land'
FROM sex WHERE COALESCE(lad19cd, '') NOT IN (SELECT LAD18CD FROM land WHERE LAD18CD IS NOT NULL)
UNION
SELECT 'deaths', COALESCE(admin_geography, ''), 'no_england_map'
FROM deaths WHERE COALESCE(admin_geography, '') NOT IN (SELECT lad19_cd FROM emap)
UNION
SELECT 'cases', COALESCE(areaCode, ''), 'no_england_map'
FROM cases WHERE areaType = 'ltla' AND COALESCE(areaCode, '') NOT IN (SELECT lad19_cd FROM emap)
