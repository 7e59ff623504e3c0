SELECT rel_group, node, min(CASE WHEN cdf >= 0.75 THEN julian END) AS julian_p FROM mean_curve GROUP BY rel_group, node
