SELECT * FROM (
  WITH v AS (
    SELECT species, spawn_yr, tag_code, slot, node, min_det FROM visits WHERE min_det < DATE '2026-08-21'
  ),
  moves AS (
    SELECT v.*,
      CASE WHEN pv.node IS NULL THEN 'start'
           WHEN v.node = pv.node THEN 'no movement'
           WHEN coalesce(list_contains(p.path, pv.node), false) THEN 'forward'
           WHEN coalesce(list_contains(pp.path, v.node), false) THEN 'backward'
           ELSE 'unknown' END AS direction,
      p.path
    FROM v
    LEFT JOIN v pv ON pv.species = v.species AND pv.spawn_yr = v.spawn_yr AND pv.tag_code = v.tag_code
      AND pv.slot = v.slot - 1
    LEFT JOIN paths p ON p.node = v.node
    LEFT JOIN paths pp ON pp.node = pv.node
  ),
  destination AS (
    SELECT m.species, m.spawn_yr, m.tag_code, m.slot AS dest_slot, m.path AS dest_path
    FROM moves m
    WHERE m.slot = (SELECT max(x.slot) FROM moves x
                    WHERE x.species = m.species AND x.spawn_yr = m.spawn_yr AND x.tag_code = m.tag_code
                      AND x.direction IN ('start', 'forward', 'unknown'))
  ),
  kept AS (
    SELECT m.species, m.spawn_yr, m.tag_code, max(m.slot) AS slot
    FROM moves m JOIN destination d
      ON d.species = m.species AND d.spawn_yr = m.spawn_yr AND d.tag_code = m.tag_code
    WHERE m.slot <= d.dest_slot AND coalesce(list_contains(d.dest_path, m.node), false)
    GROUP BY m.species, m.spawn_yr, m.tag_code, m.node
  )
  SELECT m.species, m.spawn_yr, m.tag_code, m.slot, m.node, m.min_det, m.direction, k.slot IS NOT NULL AS keep
  FROM moves m
  LEFT JOIN kept k ON k.species = m.species AND k.spawn_yr = m.spawn_yr AND k.tag_code = m.tag_code
    AND k.slot = m.slot
)
