SELECT node, tags_above, tags_both, eff_est, eff_se FROM efficiency
