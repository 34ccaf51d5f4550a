, homes AS (
  SELECT DISTINCT lad19cd, bng_e, bng_n, Male + Female AS residents FROM sex
  WHERE bng_e IS NOT NULL AND bng_n IS NOT NULL AND Male + Female > 0
), weekly AS (
  SELECT c.areaCode AS lad19cd, CAST(c.sp_date - CAST((isodow(c.sp_date) + 1) % 7 AS INTEGER) AS DATE) AS week_start,
         SUM(COALESCE(c.unassigned, 0) + COALESCE(c.age60_plus, 0) + COALESCE(c.age0_59, 0)) AS cases
  FROM (SELECT DISTINCT * FROM cases WHERE areaType = 'ltla' AND sp_date IS NOT NULL) c GROUP BY ALL
), rates AS (
  SELECT w.week_start, w.lad19cd, w.cases, w.cases * 100000.0::DOUBLE / h.residents AS rate, h.bng_e, h.bng_n
  FROM weekly w JOIN homes h USING (lad19cd)
), scored AS (
  SELECT a.week_start, a.lad19cd, a.cases, a.rate, s.n, s.m, s.s, s.varies, SUM(b.rate) AS near, COUNT(*) AS k
  FROM rates a JOIN rates b ON a.week_start = b.week_start AND (a.bng_e - b.bng_e) ** 2 + (a.bng_n - b.bng_n) ** 2 <= 2500000000
  JOIN (SELECT week_start, COUNT(*) AS n, AVG(rate) AS m, stddev_pop(rate) AS s, MIN(rate) < MAX(rate) AS varies
        FROM rates GROUP BY week_start) s ON s.week_start = a.week_start
  GROUP BY ALL
), final AS (
  SELECT *, CASE WHEN varies AND k < n THEN (near - k * m) / (s * sqrt(k * (n - k) / (n - 1)::DOUBLE)) END AS score FROM scored
)
SELECT week_start, lad19cd, CAST(cases AS BIGINT) AS cases, rate, score, COALESCE(score >= 1.96, FALSE) AS hot FROM final
