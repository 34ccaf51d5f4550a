SELECT * FROM land
