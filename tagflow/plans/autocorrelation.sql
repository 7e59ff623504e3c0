SELECT * FROM (
  WITH counts AS (
    SELECT node, julian, CAST(count(*) AS BIGINT) AS n FROM pooled_first WHERE spawn_yr = 2026 GROUP BY node, julian
  ),
  grid AS (
    SELECT d.node, j.julian, x.n
    FROM (SELECT DISTINCT node FROM counts) d
    CROSS JOIN (SELECT DISTINCT julian FROM counts) j
    LEFT JOIN counts x ON x.node = d.node AND x.julian = j.julian
  ),
  pos AS (SELECT *, row_number() OVER (PARTITION BY node ORDER BY julian) AS i FROM grid),
  known AS (SELECT node, i, CAST(n AS DOUBLE) AS v FROM pos WHERE n IS NOT NULL),
  filled AS (
    SELECT p.node, p.julian,
      CASE WHEN p.n IS NOT NULL THEN CAST(p.n AS DOUBLE)
           ELSE a.v + (b.v - a.v) * (CAST(p.i - p.i0 AS DOUBLE) / CAST(p.i1 - p.i0 AS DOUBLE)) END AS n_filled
    FROM (SELECT *,
            max(CASE WHEN n IS NOT NULL THEN i END) OVER (PARTITION BY node ORDER BY i
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
            min(CASE WHEN n IS NOT NULL THEN i END) OVER (PARTITION BY node ORDER BY i
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1
          FROM pos) p
    LEFT JOIN known a ON a.node = p.node AND a.i = p.i0
    LEFT JOIN known b ON b.node = p.node AND b.i = p.i1
  ),
  diffs AS (
    SELECT node, julian, d FROM (
      SELECT node, julian, n_filled - lag(n_filled) OVER (PARTITION BY node ORDER BY julian) AS d
      FROM filled WHERE n_filled IS NOT NULL)
    WHERE d IS NOT NULL
  ),
  series AS (
    SELECT node, julian, d, row_number() OVER (PARTITION BY node ORDER BY julian) AS t FROM diffs
  ),
  stats AS (SELECT node, count(*) AS n, sum(d) / count(*) AS m FROM series GROUP BY node),
  centred AS (SELECT s.node, s.t, s.d - st.m AS c FROM series s JOIN stats st ON st.node = s.node),
  den AS (SELECT node, sum(c * c) AS den FROM centred GROUP BY node),
  lags AS (
    SELECT st.node, k.lag FROM stats st CROSS JOIN range(0, 367) k(lag)
    WHERE k.lag <= least(st.n - 1, floor(10 * log10(st.n)))
  )
  SELECT l.node, CAST(l.lag AS INTEGER) AS lag,
    CASE WHEN dn.den = 0 THEN NULL ELSE sum(a.c * b.c) / dn.den END AS r
  FROM lags l
  JOIN centred a ON a.node = l.node
  JOIN centred b ON b.node = l.node AND b.t = a.t + l.lag
  JOIN den dn ON dn.node = l.node
  GROUP BY l.node, l.lag, dn.den
)
