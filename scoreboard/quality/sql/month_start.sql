SELECT * FROM race_dates
