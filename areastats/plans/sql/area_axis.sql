SELECT DISTINCT utla19_cd AS area FROM msoa_weekly_cases WHERE utla19_cd IS NOT NULL AND utla19_cd <> ''
