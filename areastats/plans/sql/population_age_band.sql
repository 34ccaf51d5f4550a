SELECT x.area AS hlthau, CAST(SUM(a.val) AS BIGINT) AS age_group
FROM ages a JOIN hxw x ON a.lad19cd = x.lad
WHERE a.age >= 0 AND a.age < 10
GROUP BY x.area
