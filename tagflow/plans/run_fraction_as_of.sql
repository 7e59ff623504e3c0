SELECT rel_group, node, avg(cdf) AS cdf FROM timing_cdf WHERE julian = DATE '2020-08-20' GROUP BY rel_group, node
