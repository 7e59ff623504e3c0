SELECT obs_id, species, spawn_year AS spawn_yr, tag_code, site_code, antenna_id, obs_time, event_type_name, trans_status,
  file_id, mark_site, mark_date, mark_rear_type_name, rel_site, rel_date, length, flags, extract_id, landed_at
FROM tag_reads
WHERE species = 'Chinook' AND tag_code IS NOT NULL AND trim(tag_code) <> '' AND obs_time IS NOT NULL
  AND site_code IS NOT NULL
