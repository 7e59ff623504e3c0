SELECT site, CAST(sum(n_tags) AS BIGINT) AS n_tags, avg(p) AS p_mean FROM conditional GROUP BY site
