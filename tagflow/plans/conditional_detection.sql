SELECT * FROM conditional
