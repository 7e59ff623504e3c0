SELECT tag_code, mark_site, rel_group, rel_year, ocean_age,
  CASE WHEN ocean_age = 1 THEN 'Jacks' WHEN ocean_age IN (2, 3, 4) THEN 'Adults' END AS age_class,
  sby_c, exp_rate
FROM classified_marks
