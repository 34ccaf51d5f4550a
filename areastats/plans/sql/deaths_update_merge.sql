SELECT * FROM merged
