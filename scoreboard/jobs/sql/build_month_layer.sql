SELECT * FROM month_layer
