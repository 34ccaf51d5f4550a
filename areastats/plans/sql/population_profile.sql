-- Population profile of the region, upper-tier and district levels of the England map.
-- One row per level and area reached by the population and land joins; ages pivoted to columns.
SELECT p.level, p.area, 'na' AS area_name, p.bng_e, p.bng_n, p.area AS region, p.density,
       p.Male, p.Female,
       a.age0, a.age1, a.age2, a.age3, a.age4, a.age5, a.age6, a.age7, a.age8, a.age9, a.age10, a.age11, a.age12, a.age13, a.age14, a.age15, a.age16, a.age17, a.age18, a.age19, a.age20, a.age21, a.age22, a.age23, a.age24, a.age25, a.age26, a.age27, a.age28, a.age29, a.age30, a.age31, a.age32, a.age33, a.age34, a.age35, a.age36, a.age37, a.age38, a.age39, a.age40, a.age41, a.age42, a.age43, a.age44, a.age45, a.age46, a.age47, a.age48, a.age49, a.age50, a.age51, a.age52, a.age53, a.age54, a.age55, a.age56, a.age57, a.age58, a.age59, a.age60, a.age61, a.age62, a.age63, a.age64, a.age65, a.age66, a.age67, a.age68, a.age69, a.age70, a.age71, a.age72, a.age73, a.age74, a.age75, a.age76, a.age77, a.age78, a.age79, a.age80, a.age81, a.age82, a.age83, a.age84, a.age85, a.age86, a.age87, a.age88, a.age89, a.age90
FROM (
  SELECT x.level, x.area, SUM(s.Male) AS Male, SUM(s.Female) AS Female,
         CAST(SUM(s.bng_e * l.AREALHECT) AS DOUBLE) / NULLIF(SUM(l.AREALHECT), 0) AS bng_e,
         CAST(SUM(s.bng_n * l.AREALHECT) AS DOUBLE) / NULLIF(SUM(l.AREALHECT), 0) AS bng_n,
         CAST(SUM(s.Male) + SUM(s.Female) AS DOUBLE) / NULLIF(SUM(l.AREALHECT), 0) AS density
  FROM sex s JOIN land l ON s.lad19cd = l.LAD18CD JOIN exw x ON s.lad19cd = x.lad
  GROUP BY x.level, x.area
) p
LEFT JOIN (
  SELECT x.level, x.area,
         SUM(CASE WHEN a.age = 0 THEN a.val END) AS age0,
         SUM(CASE WHEN a.age = 1 THEN a.val END) AS age1,
         SUM(CASE WHEN a.age = 2 THEN a.val END) AS age2,
         SUM(CASE WHEN a.age = 3 THEN a.val END) AS age3,
         SUM(CASE WHEN a.age = 4 THEN a.val END) AS age4,
         SUM(CASE WHEN a.age = 5 THEN a.val END) AS age5,
         SUM(CASE WHEN a.age = 6 THEN a.val END) AS age6,
         SUM(CASE WHEN a.age = 7 THEN a.val END) AS age7,
         SUM(CASE WHEN a.age = 8 THEN a.val END) AS age8,
         SUM(CASE WHEN a.age = 9 THEN a.val END) AS age9,
         SUM(CASE WHEN a.age = 10 THEN a.val END) AS age10,
         SUM(CASE WHEN a.age = 11 THEN a.val END) AS age11,
         SUM(CASE WHEN a.age = 12 THEN a.val END) AS age12,
         SUM(CASE WHEN a.age = 13 THEN a.val END) AS age13,
         SUM(CASE WHEN a.age = 14 THEN a.val END) AS age14,
         SUM(CASE WHEN a.age = 15 THEN a.val END) AS age15,
         SUM(CASE WHEN a.age = 16 THEN a.val END) AS age16,
         SUM(CASE WHEN a.age = 17 THEN a.val END) AS age17,
         SUM(CASE WHEN a.age = 18 THEN a.val END) AS age18,
         SUM(CASE WHEN a.age = 19 THEN a.val END) AS age19,
         SUM(CASE WHEN a.age = 20 THEN a.val END) AS age20,
         SUM(CASE WHEN a.age = 21 THEN a.val END) AS age21,
         SUM(CASE WHEN a.age = 22 THEN a.val END) AS age22,
         SUM(CASE WHEN a.age = 23 THEN a.val END) AS age23,
         SUM(CASE WHEN a.age = 24 THEN a.val END) AS age24,
         SUM(CASE WHEN a.age = 25 THEN a.val END) AS age25,
         SUM(CASE WHEN a.age = 26 THEN a.val END) AS age26,
         SUM(CASE WHEN a.age = 27 THEN a.val END) AS age27,
         SUM(CASE WHEN a.age = 28 THEN a.val END) AS age28,
         SUM(CASE WHEN a.age = 29 THEN a.val END) AS age29,
         SUM(CASE WHEN a.age = 30 THEN a.val END) AS age30,
         SUM(CASE WHEN a.age = 31 THEN a.val END) AS age31,
         SUM(CASE WHEN a.age = 32 THEN a.val END) AS age32,
         SUM(CASE WHEN a.age = 33 THEN a.val END) AS age33,
         SUM(CASE WHEN a.age = 34 THEN a.val END) AS age34,
         SUM(CASE WHEN a.age = 35 THEN a.val END) AS age35,
         SUM(CASE WHEN a.age = 36 THEN a.val END) AS age36,
         SUM(CASE WHEN a.age = 37 THEN a.val END) AS age37,
         SUM(CASE WHEN a.age = 38 THEN a.val END) AS age38,
         SUM(CASE WHEN a.age = 39 THEN a.val END) AS age39,
         SUM(CASE WHEN a.age = 40 THEN a.val END) AS age40,
         SUM(CASE WHEN a.age = 41 THEN a.val END) AS age41,
         SUM(CASE WHEN a.age = 42 THEN a.val END) AS age42,
         SUM(CASE WHEN a.age = 43 THEN a.val END) AS age43,
         SUM(CASE WHEN a.age = 44 THEN a.val END) AS age44,
         SUM(CASE WHEN a.age = 45 THEN a.val END) AS age45,
         SUM(CASE WHEN a.age = 46 THEN a.val END) AS age46,
         SUM(CASE WHEN a.age = 47 THEN a.val END) AS age47,
         SUM(CASE WHEN a.age = 48 THEN a.val END) AS age48,
         SUM(CASE WHEN a.age = 49 THEN a.val END) AS age49,
         SUM(CASE WHEN a.age = 50 THEN a.val END) AS age50,
         SUM(CASE WHEN a.age = 51 THEN a.val END) AS age51,
         SUM(CASE WHEN a.age = 52 THEN a.val END) AS age52,
         SUM(CASE WHEN a.age = 53 THEN a.val END) AS age53,
         SUM(CASE WHEN a.age = 54 THEN a.val END) AS age54,
         SUM(CASE WHEN a.age = 55 THEN a.val END) AS age55,
         SUM(CASE WHEN a.age = 56 THEN a.val END) AS age56,
         SUM(CASE WHEN a.age = 57 THEN a.val END) AS age57,
         SUM(CASE WHEN a.age = 58 THEN a.val END) AS age58,
         SUM(CASE WHEN a.age = 59 THEN a.val END) AS age59,
         SUM(CASE WHEN a.age = 60 THEN a.val END) AS age60,
         SUM(CASE WHEN a.age = 61 THEN a.val END) AS age61,
         SUM(CASE WHEN a.age = 62 THEN a.val END) AS age62,
         SUM(CASE WHEN a.age = 63 THEN a.val END) AS age63,
         SUM(CASE WHEN a.age = 64 THEN a.val END) AS age64,
         SUM(CASE WHEN a.age = 65 THEN a.val END) AS age65,
         SUM(CASE WHEN a.age = 66 THEN a.val END) AS age66,
         SUM(CASE WHEN a.age = 67 THEN a.val END) AS age67,
         SUM(CASE WHEN a.age = 68 THEN a.val END) AS age68,
         SUM(CASE WHEN a.age = 69 THEN a.val END) AS age69,
         SUM(CASE WHEN a.age = 70 THEN a.val END) AS age70,
         SUM(CASE WHEN a.age = 71 THEN a.val END) AS age71,
         SUM(CASE WHEN a.age = 72 THEN a.val END) AS age72,
         SUM(CASE WHEN a.age = 73 THEN a.val END) AS age73,
         SUM(CASE WHEN a.age = 74 THEN a.val END) AS age74,
         SUM(CASE WHEN a.age = 75 THEN a.val END) AS age75,
         SUM(CASE WHEN a.age = 76 THEN a.val END) AS age76,
         SUM(CASE WHEN a.age = 77 THEN a.val END) AS age77,
         SUM(CASE WHEN a.age = 78 THEN a.val END) AS age78,
         SUM(CASE WHEN a.age = 79 THEN a.val END) AS age79,
         SUM(CASE WHEN a.age = 80 THEN a.val END) AS age80,
         SUM(CASE WHEN a.age = 81 THEN a.val END) AS age81,
         SUM(CASE WHEN a.age = 82 THEN a.val END) AS age82,
         SUM(CASE WHEN a.age = 83 THEN a.val END) AS age83,
         SUM(CASE WHEN a.age = 84 THEN a.val END) AS age84,
         SUM(CASE WHEN a.age = 85 THEN a.val END) AS age85,
         SUM(CASE WHEN a.age = 86 THEN a.val END) AS age86,
         SUM(CASE WHEN a.age = 87 THEN a.val END) AS age87,
         SUM(CASE WHEN a.age = 88 THEN a.val END) AS age88,
         SUM(CASE WHEN a.age = 89 THEN a.val END) AS age89,
         SUM(CASE WHEN a.age = 90 THEN a.val END) AS age90
  FROM ages a JOIN exw x ON a.lad19cd = x.lad
  GROUP BY x.level, x.area
) a ON p.level = a.level AND p.area = a.area
