SELECT c.tag_code, c.rel_group, c.rel_year, c.exp_rate,
  CASE WHEN c.rel_group = 'LGRLDR' THEN CAST(1 AS DOUBLE) / CAST(0.186 AS DOUBLE)
       WHEN c.exp_rate IS NOT NULL THEN c.exp_rate ELSE g.ral_exp_rate END AS rate,
  CASE WHEN c.rel_group = 'LGRLDR' THEN 'trap' WHEN c.exp_rate IS NOT NULL THEN 'tag'
       WHEN g.ral_exp_rate IS NOT NULL THEN 'group' END AS source
FROM classified_marks c LEFT JOIN group_rates g
  ON g.rel_group IS NOT DISTINCT FROM c.rel_group AND g.rel_year IS NOT DISTINCT FROM c.rel_year
WHERE c.rel_group IS NOT NULL AND c.mark_site IN ('LGRLDR', 'MCCA')
