SELECT * FROM production_data WHERE item_code = 515
