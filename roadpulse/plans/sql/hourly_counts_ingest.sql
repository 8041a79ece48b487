SELECT * FROM valid_current
