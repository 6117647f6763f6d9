SELECT * FROM delivered_calendar
