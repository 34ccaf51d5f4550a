, long AS (
  SELECT msoa11_cd, lad19_cd, 'Week ' || substr(name, 4) AS week,
         CASE WHEN regexp_matches(regexp_replace(replace(value, ',', ''), '^\s+|\s+$', '', 'g'), '^-?[0-9]+$')
              THEN TRY_CAST(regexp_replace(replace(value, ',', ''), '^\s+|\s+$', '', 'g') AS BIGINT) END AS raw
  FROM (UNPIVOT (SELECT DISTINCT msoa11_cd, lad19_cd, COLUMNS('^wk_[0-9]+$') FROM msoa_weekly_cases)
        ON COLUMNS('^wk_[0-9]+$') INTO NAME name VALUE value)
), cells AS (
  SELECT msoa11_cd, lad19_cd, week, CASE WHEN raw >= 0 THEN raw END AS cases,
         1 + COALESCE(SUM(CASE WHEN raw >= 0 THEN raw END) OVER (PARTITION BY msoa11_cd), 0) AS weight FROM long
), district AS (
  SELECT c.areaCode AS lad19_cd, k.label AS week,
         SUM(COALESCE(c.unassigned, 0) + COALESCE(c.age60_plus, 0) + COALESCE(c.age0_59, 0)) AS val
  FROM (SELECT DISTINCT * FROM cases WHERE areaType = 'ltla') c JOIN cal k ON c.sp_date BETWEEN k.WC AND k.WE GROUP BY ALL
), groups AS (
  SELECT lad19_cd, week, list(weight) FILTER (cases IS NULL) AS weights, COALESCE(SUM(cases), 0) AS shown FROM cells GROUP BY ALL
), rests AS (
  SELECT g.lad19_cd, g.week, g.weights, LEAST(GREATEST(d.val - g.shown, 0), 2 * len(g.weights))::DOUBLE AS rest
  FROM groups g JOIN district d ON d.lad19_cd = g.lad19_cd AND d.week = g.week WHERE g.lad19_cd <> '' AND len(g.weights) > 0
), factors AS (
  -- Of the factors that keep every weight up to some bound at 2 or less, the largest one holds.
  SELECT r.lad19_cd, r.week, MAX(CASE WHEN r.rest >= capped * 2 THEN (r.rest - 2 * capped) / NULLIF(sharing, 0) END) AS f, ANY_VALUE(r.rest) AS rest
  FROM (SELECT r.*, t.bound, len(list_filter(r.weights, lambda w: w > t.bound)) AS capped,
               list_sum(list_filter(r.weights, lambda w: w <= t.bound)) AS sharing
        FROM rests r, UNNEST(r.weights) AS t(bound)) r
  WHERE (r.rest - 2 * capped) * bound <= 2 * sharing GROUP BY ALL
)
SELECT c.msoa11_cd, c.lad19_cd, c.week, CASE WHEN f.f IS NOT NULL THEN LEAST(2, f.f * c.weight)::DOUBLE END AS estimate
FROM cells c LEFT JOIN factors f ON f.lad19_cd = c.lad19_cd AND f.week = c.week WHERE c.cases IS NULL
