SELECT a.rel_group, a.node, a.tot_est AS est, CAST(coalesce(m.missed, 0) AS BIGINT) AS missed, s.share,
  CAST(round_even(CASE WHEN s.share = 0 THEN NULL ELSE (a.tot_est + coalesce(m.missed, 0)) / s.share END, 0) AS BIGINT)
    AS projected
FROM adult_report a
LEFT JOIN (SELECT rel_group, node, sum(missed) AS missed FROM outages WHERE spawn_yr = 2026 GROUP BY ALL) m
  ON m.rel_group = a.rel_group AND m.node = a.node
LEFT JOIN (SELECT rel_group, node, arg_max(cdf, julian) AS share FROM mean_curve WHERE julian <= DATE '2020-08-20'
           GROUP BY ALL) s
  ON s.rel_group = a.rel_group AND s.node = a.node
