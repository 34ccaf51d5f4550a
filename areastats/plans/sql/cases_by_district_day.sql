SELECT lad, sp_date, val FROM dcases
