SELECT * FROM outages
