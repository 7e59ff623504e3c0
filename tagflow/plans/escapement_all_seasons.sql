SELECT * FROM (
  WITH season_node_marks AS (
    SELECT DISTINCT spawn_yr, tag_code, node, rel_site, flags, mark_rear_type_name, length, rel_date, mark_site
    FROM species_visits WHERE node IN ('SFG', 'KRS', 'KRS_D', 'KRS_U', 'STR', 'ESS_D', 'ESS_U', 'ZEN_D', 'ZEN_U')
  ),
  season_classified AS (
    SELECT f.spawn_yr, f.tag_code, f.node, f.mark_site, r.sby_c, r.exp_rate,
      CASE WHEN f.rel_site = 'KNOXB' AND contains(f.flags, 'AI') THEN 'McCall - Integrated'
           WHEN f.rel_site = 'KNOXB' AND contains(f.flags, 'AD') THEN 'McCall - Segregated'
           WHEN f.rel_site = 'LGRLDR' AND f.mark_rear_type_name = 'W' THEN 'LGRLDR'
           WHEN f.rel_site = 'LGRLDR' AND contains(f.flags, 'CW') THEN 'LGRLDR' END AS rel_group,
      CAST(year(f.rel_date) AS INTEGER) AS rel_year,
      CAST(CASE WHEN f.rel_site = 'LGRLDR' AND f.length < 580 THEN 1
                WHEN f.rel_site = 'LGRLDR' AND f.length < 815 THEN 2
                WHEN f.rel_site = 'LGRLDR' AND f.length >= 815 THEN 3 ELSE r.sheet_age END AS INTEGER) AS ocean_age
    FROM season_node_marks f LEFT JOIN rate_sheet r ON r.tag = f.tag_code
  ),
  season_strata AS (
    SELECT spawn_yr, rel_group, rel_year, ocean_age, sby_c, exp_rate, node,
      CAST(count(DISTINCT tag_code) AS BIGINT) AS n_tags
    FROM season_classified WHERE rel_group IS NOT NULL AND mark_site IN ('LGRLDR', 'MCCA')
    GROUP BY spawn_yr, rel_group, rel_year, ocean_age, sby_c, exp_rate, node
  ),
  season_expanded AS (
    SELECT spawn_yr, rel_group, rel_year, ocean_age, node, n_tags,
      CAST(round_even(n_tags * rate, 0) AS BIGINT) AS n_tags_exp
    FROM (
      SELECT s.*, CASE WHEN s.rel_group = 'LGRLDR' THEN CAST(1 AS DOUBLE) / CAST(0.186 AS DOUBLE)
                       WHEN s.exp_rate IS NULL THEN g.ral_exp_rate ELSE s.exp_rate END AS rate
      FROM season_strata s LEFT JOIN group_rates g
        ON g.rel_group IS NOT DISTINCT FROM s.rel_group AND g.rel_year IS NOT DISTINCT FROM s.rel_year)
  ),
  season_rollup AS (
    SELECT spawn_yr, rel_group, rel_year, ocean_age, node, CAST(sum(n_tags) AS BIGINT) AS n_tags,
      CAST(coalesce(sum(n_tags_exp), 0) AS BIGINT) AS n_tags_exp
    FROM season_expanded GROUP BY spawn_yr, rel_group, rel_year, ocean_age, node
  ),
  season_rows AS (
    SELECT r.*, e.eff_est,
      CASE WHEN r.ocean_age = 1 THEN 'Jacks' WHEN r.ocean_age IN (2, 3, 4) THEN 'Adults' END AS age,
      round_even(CASE WHEN e.eff_est = 0 THEN NULL ELSE r.n_tags / e.eff_est END, 0) AS est_tags,
      round_even(CASE WHEN e.eff_est = 0 THEN NULL ELSE r.n_tags_exp / e.eff_est END, 0) AS tot_est
    FROM season_rollup r LEFT JOIN efficiency_by_season e ON e.spawn_yr = r.spawn_yr AND e.node = r.node
    WHERE (contains(r.rel_group, 'McCall') OR contains(r.rel_group, 'LGR'))
      AND r.node NOT IN ('KRS_U', 'ESS_U', 'ZEN_U')
  )
  SELECT spawn_yr, rel_group, age, node, CAST(coalesce(sum(n_tags), 0) AS BIGINT) AS n_tags, eff_est,
    CAST(coalesce(sum(est_tags), 0) AS BIGINT) AS est_tags, CAST(coalesce(sum(n_tags_exp), 0) AS BIGINT) AS n_tags_exp,
    CAST(coalesce(sum(tot_est), 0) AS BIGINT) AS tot_est
  FROM season_rows GROUP BY spawn_yr, rel_group, age, node, eff_est
)
