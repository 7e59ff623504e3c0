SELECT * FROM efficiency_by_season
