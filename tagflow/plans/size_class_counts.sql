SELECT CASE WHEN length < 580 THEN 'jack' WHEN length >= 580 THEN 'adult' END AS size,
  CAST(count(DISTINCT tag_code) AS BIGINT) AS n_tags
FROM season_visits WHERE rel_site = 'LGRLDR' AND node IN ('KRS_D', 'KRS_U')
GROUP BY 1
