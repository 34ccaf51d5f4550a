SELECT * FROM deaths
