SELECT * FROM counted_index
