SELECT spawn_yr, tag_code,
  CASE WHEN mark_site = 'MCCA' AND contains(flags, 'AD') THEN 'Segregated'
       WHEN mark_site = 'MCCA' AND flags IS NOT NULL THEN 'Integrated'
       WHEN mark_site = 'LGRLDR' AND mark_rear_type_name <> 'H' THEN 'Natural' END AS origin
FROM mark_records WHERE species = 'Chinook'
