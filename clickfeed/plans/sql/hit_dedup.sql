-- Copies of a hit are identical, so distinct rows are distinct hits.
SELECT DISTINCT * FROM hit_log
