SELECT tag, brood_year, release_site_code, ocean_age, sby_c, expansion AS exp_rate FROM tag_rates WHERE tag IS NOT NULL
