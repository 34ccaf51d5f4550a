, live AS (
  SELECT DISTINCT pcd, laua, TRY_CAST(oseast1m AS BIGINT) AS e, TRY_CAST(osnrth1m AS BIGINT) AS n
  FROM postcode_directory
  WHERE COALESCE(doterm, '') = '' AND regexp_matches(oseast1m, '^[0-9]+$') AND regexp_matches(osnrth1m, '^[0-9]+$')
)
SELECT s.lad19cd, p.pcd, sqrt(CAST((p.e - s.bng_e) ** 2 + (p.n - s.bng_n) ** 2 AS DOUBLE)) AS metres, COALESCE(p.laua = s.lad19cd, FALSE) AS own
FROM (SELECT DISTINCT lad19cd, bng_e, bng_n FROM sex) s
JOIN live p ON p.e BETWEEN s.bng_e - 10000 AND s.bng_e + 10000 AND (p.e - s.bng_e) ** 2 + (p.n - s.bng_n) ** 2 <= 100000000
