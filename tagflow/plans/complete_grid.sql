SELECT rel_group, node, spawn_yr, julian, n FROM grid
