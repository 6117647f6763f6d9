SELECT count(*) AS kept, (SELECT count(*) FROM month_layer) - count(*) AS dropped FROM silver
