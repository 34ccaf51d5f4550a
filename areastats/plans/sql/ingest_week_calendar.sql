SELECT label AS "Week", WC, WE FROM cal
