-- Distinct hits failing at least one check, with the sorted failed checks.
SELECT hit_id, reasons FROM (
  SELECT hit_id, list_filter([
      CASE WHEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date_time' END,
      CASE WHEN event_list <> '' AND len(list_filter(string_split(event_list, ','),
                lambda x: NOT regexp_matches(x, '^\s*[+-]?[0-9]+\s*$'))) > 0 THEN 'bad_event' END,
      CASE WHEN hit_time_gmt IS NULL
                OR NOT regexp_matches(regexp_replace(hit_time_gmt, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
           THEN 'bad_time' END,
      CASE WHEN page_url IS NULL THEN 'no_url' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT * FROM hit_log))
WHERE len(reasons) > 0
