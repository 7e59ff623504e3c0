SELECT * FROM (
  WITH tags AS (
    SELECT DISTINCT tag_code, date_diff('day', DATE '1970-01-01', mark_date) AS d
    FROM season_visits
    WHERE node = 'KRS_D' AND rel_site = 'LGRLDR' AND mark_rear_type_name = 'W' AND mark_date IS NOT NULL
  ),
  rng AS (SELECT min(d) AS lo, max(d) AS hi, (max(d) - min(d)) / CAST(30 AS DOUBLE) AS width FROM tags),
  binned AS (
    SELECT CAST(CASE WHEN t.d = r.hi THEN 30 ELSE (t.d - r.lo) * 30 // (r.hi - r.lo) + 1 END AS INTEGER) AS bin,
      count(DISTINCT t.tag_code) AS n
    FROM tags t CROSS JOIN rng r GROUP BY 1
  )
  SELECT CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * r.width AS bin_start,
    CAST(coalesce(x.n, 0) AS BIGINT) AS n_tags
  FROM rng r CROSS JOIN range(1, 31) b(bin) LEFT JOIN binned x ON x.bin = b.bin
  WHERE r.lo IS NOT NULL
)
