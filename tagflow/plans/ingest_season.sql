SELECT species, spawn_yr, tag_code, node, event_type_name, slot, n_dets, min_det, max_det, duration, travel_time,
  mark_site, mark_date, mark_rear_type_name, rel_site, rel_date, length, flags
FROM visits
