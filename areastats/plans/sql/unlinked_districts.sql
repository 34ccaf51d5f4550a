SELECT lad19_cd, COALESCE(MIN(CASE WHEN lad19_nm <> '' THEN lad19_nm END), '') AS lad19_nm
FROM msoa_weekly_cases
WHERE lad19_cd IS NOT NULL AND lad19_cd <> ''
  AND lad19_cd NOT IN (SELECT laua FROM postcode_directory WHERE laua IS NOT NULL)
GROUP BY lad19_cd
