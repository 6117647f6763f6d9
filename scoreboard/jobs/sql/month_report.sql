SELECT * FROM top_ten WHERE ym = '2012-08'
