SELECT 'past' AS series, rel_group, node, spawn_yr, julian, cdf FROM timing_cdf WHERE spawn_yr <> 2026
UNION ALL
SELECT 'mean' AS series, rel_group, node, CAST(NULL AS INTEGER) AS spawn_yr, julian, cdf FROM mean_curve
UNION ALL
SELECT 'current' AS series, rel_group, node, spawn_yr, julian, cdf FROM timing_cdf WHERE spawn_yr = 2026
