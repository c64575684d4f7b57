-- Each distinct event token with its trimmed base-10 integer code.
SELECT token,
       CASE WHEN regexp_matches(regexp_replace(token, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(token, '^\s+|\s+$', '', 'g') AS INTEGER) END AS code
FROM (SELECT DISTINCT unnest(string_split(event_list, ',')) AS token
      FROM hit_log WHERE event_list IS NOT NULL)
