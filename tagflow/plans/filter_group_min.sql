SELECT spawn_yr, tag_code, node, slot, min_det FROM species_visits
QUALIFY min_det = min(min_det) OVER (PARTITION BY spawn_yr, tag_code, node)
  AND count(min_det) OVER (PARTITION BY spawn_yr, tag_code, node) = count(*) OVER (PARTITION BY spawn_yr, tag_code, node)
