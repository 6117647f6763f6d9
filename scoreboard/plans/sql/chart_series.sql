SELECT ym, row_number() OVER (PARTITION BY ym ORDER BY pos DESC) AS bar_pos, constructor_id,
  constructor_name AS bar_label, points_m AS bar_value,
  'Top 10 Constructors — ' || ym AS title, 'top10_' || ym AS report_key
FROM top_ten
