SELECT race_id, moment AS wall_clock, written_zone AS dropped_zone
FROM races LEFT JOIN moments ON race_date = written
