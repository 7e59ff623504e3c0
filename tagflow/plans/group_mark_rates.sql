SELECT * FROM group_rates
