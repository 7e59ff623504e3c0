SELECT rel_group, age, node, n_tags, eff_est, est_tags, n_tags_exp, tot_est FROM escapement
