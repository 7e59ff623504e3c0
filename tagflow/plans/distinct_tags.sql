SELECT DISTINCT species, spawn_yr, tag_code, node FROM visits
