SELECT x.area AS hlthau, CAST(SUM(s.Male) AS BIGINT) AS male, CAST(SUM(s.Female) AS BIGINT) AS female
FROM sex s JOIN hxw x ON s.lad19cd = x.lad
GROUP BY x.area
