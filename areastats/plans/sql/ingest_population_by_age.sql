SELECT * FROM ages
