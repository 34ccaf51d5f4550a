SELECT x.area, a.age, CAST(SUM(a.val) AS BIGINT) AS val
FROM ages a JOIN exw x ON a.lad19cd = x.lad
WHERE x.level = 'utla19_cd' AND x.area = 'Q08999999'
GROUP BY x.area, a.age
