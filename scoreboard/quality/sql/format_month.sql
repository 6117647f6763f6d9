SELECT race_id, strftime(m, '%Y-%m') AS ym FROM race_dates
