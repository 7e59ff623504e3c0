SELECT spawn_yr, rel_group, julian, n,
  CAST(sum(n) OVER (PARTITION BY spawn_yr, rel_group ORDER BY julian ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DOUBLE) / sum(n) OVER (PARTITION BY spawn_yr, rel_group) AS ecdf
FROM (SELECT spawn_yr, rel_group, julian, CAST(count(*) AS BIGINT) AS n FROM arrivals GROUP BY spawn_yr, rel_group, julian)
