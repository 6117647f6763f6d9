SELECT row_number() OVER (ORDER BY constructor_id NULLS LAST, m) AS pos, * FROM gold
