-- Cases per 100,000 residents, crude and weighted by the age mix of all counting districts.
, sick AS (
  SELECT areaCode AS lad, SUM(COALESCE(age0_59, 0)) AS c0, SUM(COALESCE(age60_plus, 0)) AS c1
  FROM (SELECT DISTINCT * FROM cases) WHERE areaType = 'ltla' GROUP BY ALL
), people AS (
  SELECT lad19cd AS lad, SUM(val) FILTER (age < 60) AS r0, SUM(val) FILTER (age >= 60) AS r1
  FROM (SELECT DISTINCT * FROM ages) GROUP BY ALL
), counting AS (
  SELECT * FROM sick JOIN people USING (lad)
  WHERE r0 > 0 AND r1 > 0 AND lad IN (SELECT lad19_cd FROM emap WHERE lad19_cd <> '')
), total AS (SELECT SUM(r0) AS w0, SUM(r1) AS w1 FROM counting)
SELECT level, area, CAST(SUM(c0 + c1) AS BIGINT) AS cases, CAST(SUM(r0 + r1) AS BIGINT) AS residents,
       SUM(c0 + c1) * 100000.0::DOUBLE / SUM(r0 + r1) AS crude_rate,
       100000.0::DOUBLE * (SUM(c0)::DOUBLE / SUM(r0) * ANY_VALUE(w0)::DOUBLE + SUM(c1)::DOUBLE / SUM(r1) * ANY_VALUE(w1)::DOUBLE)
         / ANY_VALUE(w0 + w1)::DOUBLE AS standard_rate
FROM counting JOIN exw USING (lad), total WHERE area <> '' GROUP BY ALL
