SELECT species, spawn_yr, tag_code, slot, node FROM compressed c
WHERE EXISTS (SELECT 1 FROM compressed s WHERE s.species = c.species AND s.spawn_yr = c.spawn_yr
              AND s.tag_code = c.tag_code AND s.node IN ('SFG', 'KRS_D'))
