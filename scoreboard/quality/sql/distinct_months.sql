SELECT DISTINCT ym FROM top_ten ORDER BY ym
