SELECT * FROM top_ten
