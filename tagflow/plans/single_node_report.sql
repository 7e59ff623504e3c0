SELECT regexp_replace(rel_group, '^(McCall - |LGR - )', '') AS "group", CAST(sum(n_tags) AS BIGINT) AS n_tags,
  CAST(coalesce(sum(n_tags_exp), 0) AS BIGINT) AS n_tags_exp
FROM rollup WHERE node = 'KRS_D' GROUP BY 1
