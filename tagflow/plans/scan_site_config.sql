SELECT site_code, antenna_id, node FROM site_antennas
