SELECT * FROM emap6
