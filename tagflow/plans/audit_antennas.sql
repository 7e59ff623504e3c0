, unlisted AS (
  SELECT r.*, NOT EXISTS (SELECT 1 FROM dedup_reads o JOIN site_antennas a ON a.site_code = o.site_code AND a.antenna_id = o.antenna_id
                          WHERE o.spawn_yr = r.spawn_yr AND o.site_code = r.site_code AND o.tag_code = r.tag_code) AS lost
  FROM dedup_reads r
  WHERE NOT EXISTS (SELECT 1 FROM site_antennas a WHERE a.site_code = r.site_code AND a.antenna_id = r.antenna_id)
)
SELECT spawn_yr, site_code, antenna_id, site_code IN (SELECT site_code FROM site_antennas) AS site_known,
  count(*) AS n_reads, count(DISTINCT tag_code) AS n_tags, count(DISTINCT CASE WHEN lost THEN tag_code END) AS tags_lost,
  min(obs_time) AS first_read, max(obs_time) AS last_read
FROM unlisted GROUP BY spawn_yr, site_code, antenna_id
