SELECT * FROM compressed
