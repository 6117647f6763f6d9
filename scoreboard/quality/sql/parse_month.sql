SELECT DISTINCT strftime(m, '%Y-%m') AS ym, m FROM gold
