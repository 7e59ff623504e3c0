SELECT rel_group, sfg, krs, CASE WHEN sfg = 0 THEN NULL ELSE CAST(krs AS DOUBLE) / sfg END AS conversion
FROM (
  SELECT rel_group, CAST(coalesce(sum(CASE WHEN node = 'SFG' THEN tot_est END), 0) AS BIGINT) AS sfg,
    CAST(coalesce(sum(CASE WHEN node = 'KRS_D' THEN tot_est END), 0) AS BIGINT) AS krs
  FROM adult_report GROUP BY rel_group
  UNION ALL
  SELECT 'All', CAST(coalesce(sum(CASE WHEN node = 'SFG' THEN tot_est END), 0) AS BIGINT),
    CAST(coalesce(sum(CASE WHEN node = 'KRS_D' THEN tot_est END), 0) AS BIGINT)
  FROM adult_report)
