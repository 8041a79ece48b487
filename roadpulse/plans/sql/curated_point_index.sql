SELECT * FROM curated_index
