SELECT day AS sp_date FROM days
