SELECT rel_group, rel_year, ocean_age, sby_c, exp_rate, node, n_tags, n_tags_exp FROM expanded
