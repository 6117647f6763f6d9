SELECT * EXCLUDE (origin) FROM any_gold WHERE origin = 'history and feed'
