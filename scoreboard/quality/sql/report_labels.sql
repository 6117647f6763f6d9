SELECT DISTINCT ym, 'Top 10 Constructors — ' || ym AS title, 'top10_' || ym AS report_key
FROM top_ten
