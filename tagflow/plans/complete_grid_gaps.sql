SELECT * FROM (
  WITH counts AS (
    SELECT node, julian, CAST(count(*) AS BIGINT) AS n FROM pooled_first WHERE spawn_yr = 2026 GROUP BY node, julian
  ),
  grid AS (
    SELECT d.node, j.julian, x.n
    FROM (SELECT DISTINCT node FROM counts) d
    CROSS JOIN (SELECT DISTINCT julian FROM counts) j
    LEFT JOIN counts x ON x.node = d.node AND x.julian = j.julian
  )
  SELECT * FROM grid
)
