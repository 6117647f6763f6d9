SELECT * EXCLUDE (origin) FROM any_top_ten WHERE origin = 'files'
