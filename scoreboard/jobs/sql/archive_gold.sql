SELECT * EXCLUDE (origin) FROM any_gold WHERE origin = 'archive'
