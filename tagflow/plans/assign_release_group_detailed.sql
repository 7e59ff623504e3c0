SELECT spawn_yr, tag_code,
  CASE WHEN rel_site = 'KNOXB' AND contains(flags, 'AI') THEN 'McCall - Integrated'
       WHEN rel_site = 'KNOXB' AND contains(flags, 'AD') THEN 'McCall - Segregated'
       WHEN rel_site = 'LGRLDR' AND mark_rear_type_name = 'W' THEN 'LGR - NOR'
       WHEN rel_site = 'LGRLDR' AND contains(flags, 'CW') THEN 'LGR - HOR'
       WHEN rel_site = 'KNOXB' AND mark_rear_type_name = 'W' THEN 'KNOXB - NOR'
       WHEN rel_site = 'SFKTRP' AND mark_rear_type_name = 'W' THEN 'SFKTRP - NOR' END AS rel_group
FROM mark_records WHERE species = 'Chinook'
