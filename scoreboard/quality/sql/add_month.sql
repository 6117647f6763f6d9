SELECT race_id, constructor_id, race_date, date_trunc('month', race_date)::DATE AS m FROM archive
