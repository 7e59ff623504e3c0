SELECT DISTINCT tag_code FROM tag_reads
WHERE species = 'Chinook' AND spawn_year = 2026 AND mark_site IN ('LGRLDR', 'MCCA') AND tag_code IS NOT NULL
