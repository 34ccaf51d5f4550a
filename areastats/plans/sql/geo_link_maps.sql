SELECT rgn19_cd, rgn19_nm, utla19_cd, utla19_nm, lad19_cd, lad19_nm, lad19_cd AS laua
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY lad19_cd
                               ORDER BY rgn19_cd, rgn19_nm, utla19_cd, utla19_nm, lad19_nm) AS rn
  FROM emap6 WHERE lad19_cd IN (SELECT laua FROM postcode_directory WHERE laua IS NOT NULL)
) t
WHERE rn = 1
