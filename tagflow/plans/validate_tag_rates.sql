SELECT tag, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT expansion) AS BIGINT) AS n_rates,
  count(DISTINCT expansion) > 1 AS conflicting
FROM tag_rates WHERE tag IS NOT NULL GROUP BY tag HAVING count(*) > 1
