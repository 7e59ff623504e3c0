SELECT rel_group, rel_year, ocean_age, sby_c, exp_rate, node, CAST(sum(n) AS BIGINT) AS n_tags
FROM (
  SELECT node, rel_year, ocean_age, sby_c, expansion AS exp_rate, n,
    CASE WHEN rel_site = 'KNOXB' AND contains(flags, 'AI') THEN 'McCall - Integrated'
         WHEN rel_site = 'KNOXB' AND contains(flags, 'AD') THEN 'McCall - Segregated'
         WHEN rel_site = 'LGRLDR' AND mark_rear_type_name = 'W' THEN 'LGR - NOR'
         WHEN rel_site = 'LGRLDR' AND contains(flags, 'CW') THEN 'LGR - HOR'
         WHEN rel_site = 'KNOXB' AND mark_rear_type_name = 'W' THEN 'KNOXB - NOR'
         WHEN rel_site = 'SFKTRP' AND mark_rear_type_name = 'W' THEN 'SFKTRP - NOR' END AS rel_group
  FROM (
    SELECT f.node, f.rel_site, f.mark_rear_type_name, f.flags, CAST(year(f.rel_date) AS INTEGER) AS rel_year,
      t.ocean_age, t.sby_c, t.expansion, count(DISTINCT f.tag_code) AS n
    FROM (
      SELECT * FROM season_visits WHERE node IN ('SFG', 'KRS_D', 'KRS_U', 'STR')
      QUALIFY min_det = min(min_det) OVER (PARTITION BY spawn_yr, tag_code, node)
        AND count(min_det) OVER (PARTITION BY spawn_yr, tag_code, node)
            = count(*) OVER (PARTITION BY spawn_yr, tag_code, node)
    ) f
    LEFT JOIN (SELECT * FROM tag_rates WHERE tag IS NOT NULL) t ON t.tag = f.tag_code
    GROUP BY f.node, f.rel_site, f.mark_rear_type_name, f.flags, CAST(year(f.rel_date) AS INTEGER),
      t.ocean_age, t.sby_c, t.expansion
  )
)
WHERE rel_group IS NOT NULL
GROUP BY rel_group, rel_year, ocean_age, sby_c, exp_rate, node
