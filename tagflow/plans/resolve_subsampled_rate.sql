SELECT d.tag_code, d.rel_group, d.rel_year,
  CASE WHEN d.rel_group = 'LGR - NOR' THEN CAST(1 AS DOUBLE) / CAST(0.20 AS DOUBLE)
       WHEN d.rel_group = 'LGR - HOR' THEN CAST(1 AS DOUBLE) / (CAST(0.20 AS DOUBLE) * CAST(0.25 AS DOUBLE))
       WHEN s.exp_rate IS NOT NULL THEN s.exp_rate ELSE g.ral_exp_rate END AS rate
FROM (
  SELECT tag_code, CAST(year(rel_date) AS INTEGER) AS rel_year,
    CASE WHEN rel_site = 'KNOXB' AND contains(flags, 'AI') THEN 'McCall - Integrated'
         WHEN rel_site = 'KNOXB' AND contains(flags, 'AD') THEN 'McCall - Segregated'
         WHEN rel_site = 'LGRLDR' AND mark_rear_type_name = 'W' THEN 'LGR - NOR'
         WHEN rel_site = 'LGRLDR' AND contains(flags, 'CW') THEN 'LGR - HOR'
         WHEN rel_site = 'KNOXB' AND mark_rear_type_name = 'W' THEN 'KNOXB - NOR'
         WHEN rel_site = 'SFKTRP' AND mark_rear_type_name = 'W' THEN 'SFKTRP - NOR' END AS rel_group
  FROM mark_records WHERE species = 'Chinook' AND spawn_yr = 2026
) d
LEFT JOIN rate_sheet s ON s.tag = d.tag_code
LEFT JOIN group_rates g
  ON g.rel_group IS NOT DISTINCT FROM d.rel_group AND g.rel_year IS NOT DISTINCT FROM d.rel_year
WHERE d.rel_group IS NOT NULL
