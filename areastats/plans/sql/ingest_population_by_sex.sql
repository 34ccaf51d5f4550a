SELECT * FROM sex
