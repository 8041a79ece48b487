SELECT * FROM summer_index
