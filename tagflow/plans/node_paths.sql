SELECT node, path, CAST(len(path) AS INTEGER) AS node_order FROM paths
