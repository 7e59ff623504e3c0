SELECT obs_id, species, spawn_year AS spawn_yr, tag_code, site_code, antenna_id, obs_time, event_type_name, extract_id,
  landed_at
FROM tag_reads
WHERE tag_code IS NOT NULL AND trim(tag_code) <> '' AND obs_time IS NOT NULL AND site_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY landed_at, extract_id) = 1
