SELECT spawn_yr, tag_code, node, slot, min_det FROM species_visits
QUALIFY row_number() OVER (PARTITION BY spawn_yr, tag_code, node ORDER BY min_det NULLS LAST, slot) = 1
