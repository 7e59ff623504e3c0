SELECT obs_id, extract_id, site_code, antenna_id, coalesce(a.a_node, r.site_code) AS node
FROM tag_reads r LEFT JOIN antenna_nodes a ON a.a_site = r.site_code AND a.a_antenna = r.antenna_id
