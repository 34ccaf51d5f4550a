-- Cases of district rows summed into the death-reporting weeks per England area.
SELECT x.level, x.area, w.WC AS week_start, CAST(SUM(d.val) AS BIGINT) AS cases
FROM dcases d
JOIN (
  SELECT DISTINCT WC, day FROM (
    SELECT WC, CAST(unnest(generate_series(WC, WE, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT WC, WE FROM cal WHERE WC IS NOT NULL AND WE IS NOT NULL AND WC <= WE)
    UNION ALL
    -- Weeks go on after the calendar's last one.
    SELECT l.WC + 7 * k, CAST(l.WC + 7 * k + i AS DATE)
    FROM (SELECT WC FROM cal WHERE WC <= WE ORDER BY WE DESC, WC DESC LIMIT 1) l,
         (SELECT CAST(unnest(range(1, 520)) AS INTEGER) AS k), (SELECT CAST(unnest(range(7)) AS INTEGER) AS i)
  )
) w ON d.sp_date = w.day
JOIN exw x ON d.lad = x.lad
GROUP BY ALL
