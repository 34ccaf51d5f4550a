SELECT lad, area FROM hxw
