SELECT * FROM gold WHERE m = DATE '2012-08-01'
