SELECT * FROM histories
