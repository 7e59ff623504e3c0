SELECT CAST(row_number() OVER (ORDER BY list_position(['SFG', 'KRS_D', 'ESS_D', 'ZEN_D'], node),
                                        rel_group ASC NULLS LAST, rel_year ASC NULLS LAST,
                                        ocean_age ASC NULLS LAST, sby_c ASC NULLS LAST,
                                        exp_rate ASC NULLS LAST) AS INTEGER) AS position,
  node, rel_group, rel_year, ocean_age, sby_c, exp_rate, n_tags, n_tags_exp
FROM expanded WHERE node IN ('SFG', 'KRS_D', 'ESS_D', 'ZEN_D')
