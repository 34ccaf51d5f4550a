SELECT MIN(label) AS "Week", WC FROM cal WHERE WC < DATE '2020-09-22' GROUP BY WC
