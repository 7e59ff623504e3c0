SELECT node, spawn_yr, CAST(max(n) AS BIGINT) AS n_tags,
  min(CASE WHEN rk = greatest(ceil(n * 0.01), 1) THEN julian END) AS p01,
  min(CASE WHEN rk = greatest(ceil(n * 0.10), 1) THEN julian END) AS p10,
  min(CASE WHEN rk = greatest(ceil(n * 0.25), 1) THEN julian END) AS p25,
  min(CASE WHEN rk = greatest(ceil(n * 0.50), 1) THEN julian END) AS p50,
  min(CASE WHEN rk = greatest(ceil(n * 0.75), 1) THEN julian END) AS p75,
  min(CASE WHEN rk = greatest(ceil(n * 0.90), 1) THEN julian END) AS p90,
  min(CASE WHEN rk = greatest(ceil(n * 0.99), 1) THEN julian END) AS p99
FROM (SELECT node, spawn_yr, julian,
        row_number() OVER (PARTITION BY node, spawn_yr ORDER BY julian) AS rk,
        count(*) OVER (PARTITION BY node, spawn_yr) AS n
      FROM pooled_first)
GROUP BY node, spawn_yr
