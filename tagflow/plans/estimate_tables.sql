-- Shared tables of the escapement estimate, written for DuckDB over views named
-- like the input tables. Each query's own .sql file adds its final SELECT.
WITH RECURSIVE
valid_reads AS (
  SELECT r.*, r.spawn_year AS spawn_yr FROM tag_reads r
  WHERE r.tag_code IS NOT NULL AND r.obs_time IS NOT NULL
),
dedup_reads AS (
  SELECT * FROM valid_reads
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY landed_at, extract_id) = 1
),
antenna_nodes AS (
  SELECT site_code AS a_site, antenna_id AS a_antenna, min(node) AS a_node FROM site_antennas GROUP BY 1, 2
),
node_reads AS (
  SELECT d.*, coalesce(a.a_node, d.site_code) AS node
  FROM dedup_reads d LEFT JOIN antenna_nodes a ON a.a_site = d.site_code AND a.a_antenna = d.antenna_id
),
ordered_reads AS (
  SELECT *,
    lag(node) OVER w AS prev_node, lag(event_type_name) OVER w AS prev_event, lag(obs_time) OVER w AS prev_time,
    row_number() OVER w AS rn
  FROM node_reads
  WINDOW w AS (PARTITION BY species, spawn_yr, tag_code ORDER BY obs_time, obs_id)
),
slotted_reads AS (
  SELECT *, sum(brk) OVER (PARTITION BY species, spawn_yr, tag_code ORDER BY obs_time, obs_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS slot
  FROM (SELECT *, CASE WHEN prev_time IS NULL OR node IS DISTINCT FROM prev_node
                         OR event_type_name IS DISTINCT FROM prev_event THEN 1 ELSE 0 END AS brk
        FROM ordered_reads)
),
compressed AS (
  SELECT species, spawn_yr, tag_code, node, event_type_name, CAST(slot AS BIGINT) AS slot,
    CAST(count(*) AS BIGINT) AS n_dets, min(obs_time) AS min_det, max(obs_time) AS max_det,
    (epoch_us(max(obs_time)) - epoch_us(min(obs_time))) / CAST(86400000000 AS DOUBLE) AS duration,
    (epoch_us(min(obs_time)) - epoch_us(max(CASE WHEN brk = 1 THEN prev_time END))) / CAST(86400000000 AS DOUBLE)
      AS travel_time
  FROM slotted_reads GROUP BY species, spawn_yr, tag_code, node, event_type_name, slot
),
first_marks AS (
  SELECT species AS m_species, spawn_yr AS m_spawn_yr, tag_code AS m_tag, mark_site, mark_date,
    mark_rear_type_name, rel_site, rel_date, length, flags
  FROM slotted_reads WHERE rn = 1
),
basin_tags AS (
  SELECT DISTINCT species AS b_species, spawn_yr AS b_spawn_yr, tag_code AS b_tag FROM compressed
  WHERE node IN ('ESS_D', 'ESS_U', 'JOHNSC', 'ZEN_D', 'ZEN_U', 'LAKEC', 'SFG', 'KRS', 'KRS_D', 'KRS_U',
                 'KNOXB', 'MCCA', 'SALSFW', 'STR')
),
visits AS (
  SELECT c.species, c.spawn_yr, c.tag_code,
    CASE WHEN c.node IN ('MCCA', 'SALSFW') THEN 'STR' ELSE c.node END AS node,
    c.event_type_name, c.slot, c.n_dets, c.min_det, c.max_det, c.duration, c.travel_time,
    m.mark_site, m.mark_date, m.mark_rear_type_name, m.rel_site, m.rel_date, m.length, m.flags
  FROM compressed c
  JOIN first_marks m ON m.m_species = c.species AND m.m_spawn_yr = c.spawn_yr AND m.m_tag = c.tag_code
  JOIN basin_tags b ON b.b_species = c.species AND b.b_spawn_yr = c.spawn_yr AND b.b_tag = c.tag_code
),
species_visits AS (SELECT * FROM visits WHERE species = 'Chinook'),
season_visits AS (SELECT * FROM species_visits WHERE spawn_yr = 2026),
mark_records AS (
  SELECT species, spawn_yr, tag_code, file_id, mark_site, mark_date, mark_rear_type_name, rel_site, rel_date,
    length, flags
  FROM valid_reads
  QUALIFY row_number() OVER (PARTITION BY species, spawn_yr, tag_code
                             ORDER BY obs_time, obs_id, landed_at, extract_id) = 1
),
edge_sites AS (SELECT parent AS site FROM site_edges UNION SELECT child FROM site_edges),
ranked_nodes AS (
  SELECT site, node,
    CASE WHEN ends_with(node, '_D') THEN 0 WHEN node = site THEN 1 WHEN ends_with(node, '_U') THEN 2 ELSE 3 END AS rk
  FROM (SELECT s.site, coalesce(a.node, s.site) AS node
        FROM edge_sites s LEFT JOIN (SELECT DISTINCT site_code, node FROM site_antennas) a ON a.site_code = s.site)
),
site_ends AS (
  SELECT site, first(node ORDER BY rk, node) AS first_node, last(node ORDER BY rk, node) AS last_node
  FROM ranked_nodes GROUP BY site
),
node_edges AS (
  SELECT parent, child FROM (
    SELECT lag(node) OVER (PARTITION BY site ORDER BY rk, node) AS parent, node AS child FROM ranked_nodes)
  WHERE parent IS NOT NULL
  UNION
  SELECT pe.last_node AS parent, ce.first_node AS child
  FROM site_edges e JOIN site_ends pe ON pe.site = e.parent JOIN site_ends ce ON ce.site = e.child
),
paths(node, path) AS (
  SELECT DISTINCT parent, [parent] FROM node_edges WHERE parent NOT IN (SELECT child FROM node_edges)
  UNION ALL
  SELECT e.child, list_append(p.path, e.child) FROM paths p JOIN node_edges e ON e.parent = p.node
),
eff_tag_nodes AS (SELECT DISTINCT spawn_yr, tag_code, node FROM species_visits),
eff_above AS (
  SELECT DISTINCT spawn_yr, tag_code, anc AS node FROM (
    SELECT t.spawn_yr, t.tag_code, unnest(p.path[1:len(p.path) - 1]) AS anc
    FROM eff_tag_nodes t JOIN paths p ON p.node = t.node)
),
eff_counts AS (
  SELECT a.spawn_yr, a.node, count(*) AS tags_above, count(t.tag_code) AS tags_both
  FROM eff_above a LEFT JOIN eff_tag_nodes t ON t.spawn_yr = a.spawn_yr AND t.tag_code = a.tag_code AND t.node = a.node
  GROUP BY a.spawn_yr, a.node
),
efficiency_by_season AS (
  SELECT spawn_yr, node, tags_above, tags_both, eff_est,
    CASE WHEN tags_above = 0 THEN NULL ELSE sqrt(eff_est * (1 - eff_est) / tags_above) END AS eff_se
  FROM (
    SELECT s.spawn_yr, p.node, CAST(coalesce(c.tags_above, 0) AS BIGINT) AS tags_above,
      CAST(coalesce(c.tags_both, 0) AS BIGINT) AS tags_both,
      CASE WHEN coalesce(c.tags_above, 0) = 0 THEN NULL ELSE CAST(c.tags_both AS DOUBLE) / c.tags_above END AS eff_est
    FROM (SELECT DISTINCT spawn_yr FROM species_visits) s
    JOIN paths p ON p.node IN ('SFG', 'KRS', 'KRS_D', 'KRS_U', 'STR', 'ESS_D', 'ESS_U', 'ZEN_D', 'ZEN_U')
    LEFT JOIN eff_counts c ON c.spawn_yr = s.spawn_yr AND c.node = p.node)
),
efficiency AS (
  SELECT node, tags_above, tags_both, eff_est, eff_se FROM efficiency_by_season WHERE spawn_yr = 2026
),
rate_sheet AS (
  SELECT tag, ocean_age AS sheet_age, sby_c, expansion AS exp_rate FROM tag_rates WHERE tag IS NOT NULL
),
group_rates AS (
  SELECT CASE WHEN hatchery = 'McCall (Int)' THEN 'McCall - Integrated'
              WHEN hatchery = 'McCall (Seg)' THEN 'McCall - Segregated' ELSE hatchery END AS rel_group,
    migr_year AS rel_year, pit_release_ral, hatch_release,
    CASE WHEN hatch_release = 0 THEN NULL ELSE pit_release_ral / hatch_release END AS ral_mark_rate,
    CASE WHEN hatch_release = 0 OR pit_release_ral = 0 THEN NULL
         ELSE CAST(1 AS DOUBLE) / (pit_release_ral / hatch_release) END AS ral_exp_rate
  FROM hatchery_releases WHERE contains(hatchery, 'McCall')
),
classified_marks AS (
  SELECT m.*, r.sby_c, r.exp_rate,
    CASE WHEN m.rel_site = 'KNOXB' AND contains(m.flags, 'AI') THEN 'McCall - Integrated'
         WHEN m.rel_site = 'KNOXB' AND contains(m.flags, 'AD') THEN 'McCall - Segregated'
         WHEN m.rel_site = 'LGRLDR' AND m.mark_rear_type_name = 'W' THEN 'LGRLDR'
         WHEN m.rel_site = 'LGRLDR' AND contains(m.flags, 'CW') THEN 'LGRLDR' END AS rel_group,
    CAST(year(m.rel_date) AS INTEGER) AS rel_year,
    CAST(CASE WHEN m.rel_site = 'LGRLDR' AND m.length < 580 THEN 1
              WHEN m.rel_site = 'LGRLDR' AND m.length < 815 THEN 2
              WHEN m.rel_site = 'LGRLDR' AND m.length >= 815 THEN 3 ELSE r.sheet_age END AS INTEGER) AS ocean_age
  FROM mark_records m LEFT JOIN rate_sheet r ON r.tag = m.tag_code
  WHERE m.species = 'Chinook' AND m.spawn_yr = 2026
),
node_marks AS (
  SELECT DISTINCT tag_code, node, rel_site, flags, mark_rear_type_name, length, rel_date, mark_site
  FROM season_visits WHERE node IN ('SFG', 'KRS', 'KRS_D', 'KRS_U', 'STR', 'ESS_D', 'ESS_U', 'ZEN_D', 'ZEN_U')
),
classified_visits AS (
  SELECT f.tag_code, f.node, f.mark_site, r.sby_c, r.exp_rate,
    CASE WHEN f.rel_site = 'KNOXB' AND contains(f.flags, 'AI') THEN 'McCall - Integrated'
         WHEN f.rel_site = 'KNOXB' AND contains(f.flags, 'AD') THEN 'McCall - Segregated'
         WHEN f.rel_site = 'LGRLDR' AND f.mark_rear_type_name = 'W' THEN 'LGRLDR'
         WHEN f.rel_site = 'LGRLDR' AND contains(f.flags, 'CW') THEN 'LGRLDR' END AS rel_group,
    CAST(year(f.rel_date) AS INTEGER) AS rel_year,
    CAST(CASE WHEN f.rel_site = 'LGRLDR' AND f.length < 580 THEN 1
              WHEN f.rel_site = 'LGRLDR' AND f.length < 815 THEN 2
              WHEN f.rel_site = 'LGRLDR' AND f.length >= 815 THEN 3 ELSE r.sheet_age END AS INTEGER) AS ocean_age
  FROM node_marks f LEFT JOIN rate_sheet r ON r.tag = f.tag_code
),
strata AS (
  SELECT rel_group, rel_year, ocean_age, sby_c, exp_rate, node, CAST(count(DISTINCT tag_code) AS BIGINT) AS n_tags
  FROM classified_visits WHERE rel_group IS NOT NULL AND mark_site IN ('LGRLDR', 'MCCA')
  GROUP BY rel_group, rel_year, ocean_age, sby_c, exp_rate, node
),
expanded AS (
  SELECT rel_group, rel_year, ocean_age, sby_c, rate AS exp_rate, node, n_tags,
    CAST(round_even(n_tags * rate, 0) AS BIGINT) AS n_tags_exp
  FROM (
    SELECT s.*, CASE WHEN s.rel_group = 'LGRLDR' THEN CAST(1 AS DOUBLE) / CAST(0.186 AS DOUBLE)
                     WHEN s.exp_rate IS NULL THEN g.ral_exp_rate ELSE s.exp_rate END AS rate
    FROM strata s LEFT JOIN group_rates g
      ON g.rel_group IS NOT DISTINCT FROM s.rel_group AND g.rel_year IS NOT DISTINCT FROM s.rel_year)
),
rollup AS (
  SELECT rel_group, rel_year, ocean_age, node, CAST(sum(n_tags) AS BIGINT) AS n_tags,
    CAST(coalesce(sum(n_tags_exp), 0) AS BIGINT) AS n_tags_exp
  FROM expanded GROUP BY rel_group, rel_year, ocean_age, node
),
escapement_rows AS (
  SELECT r.*, e.eff_est,
    CASE WHEN r.ocean_age = 1 THEN 'Jacks' WHEN r.ocean_age IN (2, 3, 4) THEN 'Adults' END AS age,
    round_even(CASE WHEN e.eff_est = 0 THEN NULL ELSE r.n_tags / e.eff_est END, 0) AS est_tags,
    round_even(CASE WHEN e.eff_est = 0 THEN NULL ELSE r.n_tags_exp / e.eff_est END, 0) AS tot_est
  FROM rollup r LEFT JOIN efficiency e ON e.node = r.node
  WHERE (contains(r.rel_group, 'McCall') OR contains(r.rel_group, 'LGR'))
    AND r.node NOT IN ('KRS_U', 'ESS_U', 'ZEN_U')
),
escapement AS (
  SELECT rel_group, age, node, CAST(coalesce(sum(n_tags), 0) AS BIGINT) AS n_tags, eff_est,
    CAST(coalesce(sum(est_tags), 0) AS BIGINT) AS est_tags, CAST(coalesce(sum(n_tags_exp), 0) AS BIGINT) AS n_tags_exp,
    CAST(coalesce(sum(tot_est), 0) AS BIGINT) AS tot_est
  FROM escapement_rows GROUP BY rel_group, age, node, eff_est
),
adult_report AS (
  SELECT CAST(row_number() OVER (ORDER BY list_position(['SFG', 'KRS_D', 'ESS_D', 'ZEN_D'], node), rel_group)
              AS INTEGER) AS position,
    node, rel_group, n_tags, CAST(round_even(eff_est * 100, 0) AS DOUBLE) AS eff_pct, est_tags, n_tags_exp, tot_est
  FROM escapement WHERE age = 'Adults' AND node IN ('SFG', 'KRS_D', 'ESS_D', 'ZEN_D')
),
timing_fish AS (
  SELECT * FROM (
    SELECT tag_code, spawn_yr, slot, min_det,
      CASE WHEN node = 'KRS' THEN 'KRS_D' ELSE node END AS node,
      CASE WHEN rel_site = 'KNOXB' AND contains(flags, 'AI') THEN 'McCall - Integrated'
           WHEN rel_site = 'KNOXB' AND contains(flags, 'AD') THEN 'McCall - Segregated'
           WHEN rel_site = 'LGRLDR' AND mark_rear_type_name = 'W' THEN 'LGRLDR'
           WHEN rel_site = 'LGRLDR' AND contains(flags, 'CW') THEN 'LGRLDR' END AS rel_group,
      make_date(2020, month(min_det), day(min_det)) AS julian
    FROM species_visits
    WHERE mark_site IN ('LGRLDR', 'MCCA') AND rel_site IN ('LGRLDR', 'KNOXB'))
  WHERE rel_group IS NOT NULL AND node IN ('SFG', 'KRS_D')
),
arrivals AS (
  SELECT * FROM timing_fish
  QUALIFY row_number() OVER (PARTITION BY rel_group, node, tag_code ORDER BY min_det, spawn_yr, slot) = 1
),
daily AS (
  SELECT rel_group, node, spawn_yr, julian, CAST(count(*) AS BIGINT) AS n FROM arrivals
  GROUP BY rel_group, node, spawn_yr, julian
),
grid AS (
  SELECT g.rel_group, d.node, s.spawn_yr, j.julian, CAST(coalesce(x.n, 0) AS BIGINT) AS n
  FROM (SELECT DISTINCT rel_group FROM daily) g
  CROSS JOIN (SELECT DISTINCT node FROM daily) d
  CROSS JOIN (SELECT DISTINCT spawn_yr FROM daily) s
  CROSS JOIN (SELECT DISTINCT julian FROM daily) j
  LEFT JOIN daily x ON x.rel_group = g.rel_group AND x.node = d.node AND x.spawn_yr = s.spawn_yr AND x.julian = j.julian
),
timing_cdf AS (
  SELECT rel_group, node, spawn_yr, julian, n, csum,
    CASE WHEN total = 0 THEN NULL ELSE CAST(csum AS DOUBLE) / total END AS cdf
  FROM (
    SELECT *, CAST(sum(n) OVER (PARTITION BY rel_group, node, spawn_yr ORDER BY julian
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS csum,
      sum(n) OVER (PARTITION BY rel_group, node, spawn_yr) AS total
    FROM grid)
),
mean_curve AS (
  SELECT rel_group, node, julian, avg(cdf) AS cdf FROM timing_cdf WHERE spawn_yr <> 2026
  GROUP BY rel_group, node, julian
),
pooled_first AS (
  SELECT * FROM (
    SELECT tag_code, spawn_yr, slot, min_det, CASE WHEN node = 'KRS_D' THEN 'KRS' ELSE node END AS node,
      make_date(2020, month(min_det), day(min_det)) AS julian,
      CASE WHEN mark_site = 'MCCA' AND contains(flags, 'AD') THEN 'Segregated'
           WHEN mark_site = 'MCCA' AND flags IS NOT NULL THEN 'Integrated'
           WHEN mark_site = 'LGRLDR' AND mark_rear_type_name <> 'H' THEN 'Natural' END AS origin
    FROM species_visits WHERE node IN ('SFG', 'KRS', 'KRS_D'))
  WHERE origin IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY node, tag_code ORDER BY min_det) = 1
),
histories AS (
  SELECT spawn_yr, tag_code,
    CAST(max(CASE WHEN node = 'SFG' THEN 1 ELSE 0 END) AS INTEGER) AS "SFG",
    CAST(max(CASE WHEN node = 'KRS' THEN 1 ELSE 0 END) AS INTEGER) AS "KRS",
    CAST(max(CASE WHEN node = 'KRS_D' THEN 1 ELSE 0 END) AS INTEGER) AS "KRS_D",
    CAST(max(CASE WHEN node = 'KRS_U' THEN 1 ELSE 0 END) AS INTEGER) AS "KRS_U",
    CAST(max(CASE WHEN node = 'STR' THEN 1 ELSE 0 END) AS INTEGER) AS "STR",
    CAST(max(CASE WHEN node = 'ESS_D' THEN 1 ELSE 0 END) AS INTEGER) AS "ESS_D",
    CAST(max(CASE WHEN node = 'ESS_U' THEN 1 ELSE 0 END) AS INTEGER) AS "ESS_U",
    CAST(max(CASE WHEN node = 'ZEN_D' THEN 1 ELSE 0 END) AS INTEGER) AS "ZEN_D",
    CAST(max(CASE WHEN node = 'ZEN_U' THEN 1 ELSE 0 END) AS INTEGER) AS "ZEN_U",
    CAST(max(CASE WHEN node IN ('SALSFW', 'STR') THEN 1 ELSE 0 END) AS INTEGER) AS "SF_weir"
  FROM species_visits GROUP BY spawn_yr, tag_code
),
conditional AS (
  SELECT spawn_yr, 'SFG' AS site, CAST(sum(CASE WHEN krs_any OR weir THEN 1 ELSE 0 END) AS BIGINT) AS n_tags,
    CASE WHEN sum(CASE WHEN krs_any OR weir THEN 1 ELSE 0 END) = 0 THEN NULL
         ELSE CAST(sum(CASE WHEN (krs_any OR weir) AND "SFG" = 1 THEN 1 ELSE 0 END) AS DOUBLE)
              / sum(CASE WHEN krs_any OR weir THEN 1 ELSE 0 END) END AS p
  FROM (SELECT *, greatest("KRS", "KRS_D", "KRS_U") = 1 AS krs_any, "SF_weir" = 1 AS weir FROM histories)
  GROUP BY spawn_yr
  UNION ALL
  SELECT spawn_yr, 'KRS' AS site, CAST(sum(CASE WHEN weir THEN 1 ELSE 0 END) AS BIGINT) AS n_tags,
    CASE WHEN sum(CASE WHEN weir THEN 1 ELSE 0 END) = 0 THEN NULL
         ELSE CAST(sum(CASE WHEN weir AND krs_any THEN 1 ELSE 0 END) AS DOUBLE)
              / sum(CASE WHEN weir THEN 1 ELSE 0 END) END AS p
  FROM (SELECT *, greatest("KRS", "KRS_D", "KRS_U") = 1 AS krs_any, "SF_weir" = 1 AS weir FROM histories)
  GROUP BY spawn_yr
),
outage_days AS (
  SELECT spawn_yr, node, rel_group, d AS day, max(tags_per_day) AS tpd
  FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d FROM array_outages)
  GROUP BY spawn_yr, node, rel_group, d
),
outages AS (
  SELECT spawn_yr, node, rel_group, CAST(count(*) AS BIGINT) AS days, CAST(coalesce(sum(tpd), 0) AS DOUBLE) AS tags,
    CAST(round_even(CASE WHEN rel_group = 'LGRLDR' THEN coalesce(sum(tpd), 0) / CAST(0.186 AS DOUBLE) END, 0)
         AS BIGINT) AS missed
  FROM outage_days GROUP BY spawn_yr, node, rel_group
)
