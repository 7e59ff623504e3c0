SELECT node, spawn_yr, julian, n, csum, CASE WHEN total = 0 THEN NULL ELSE CAST(csum AS DOUBLE) / total END AS cdf
FROM (
  SELECT *, CAST(sum(n) OVER (PARTITION BY node, spawn_yr ORDER BY julian
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS csum,
    sum(n) OVER (PARTITION BY node, spawn_yr) AS total
  FROM (
    SELECT d.node, s.spawn_yr, j.julian, CAST(coalesce(x.n, 0) AS BIGINT) AS n
    FROM (SELECT DISTINCT node FROM pooled_first) d
    CROSS JOIN (SELECT DISTINCT spawn_yr FROM pooled_first) s
    CROSS JOIN (SELECT DISTINCT julian FROM pooled_first) j
    LEFT JOIN (SELECT node, spawn_yr, julian, count(*) AS n FROM pooled_first GROUP BY ALL) x
      ON x.node = d.node AND x.spawn_yr = s.spawn_yr AND x.julian = j.julian))
