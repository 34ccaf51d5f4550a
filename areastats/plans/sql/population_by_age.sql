SELECT x.area AS hlthau, a.age, CAST(SUM(a.val) AS BIGINT) AS val
FROM ages a JOIN hxw x ON a.lad19cd = x.lad
GROUP BY x.area, a.age
