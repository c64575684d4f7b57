WITH hits AS (
  SELECT DISTINCT ON (hit_id) hit_id, ip, user_agent, event_list, product_list, referrer,
         trim(hit_time_gmt, E' \t\n\r\f\v')::BIGINT AS t
  FROM browse_hits WHERE regexp_full_match(trim(hit_time_gmt, E' \t\n\r\f\v'), '[0-9]+')),
parsed AS (
  SELECT *, CASE WHEN contains(referrer, '//') THEN split_part(split_part(referrer, '//', 2), '/', 1) END AS domain_name,
         CASE WHEN regexp_matches(referrer, '[pqk]=')
              THEN split_part(string_split_regex(referrer, '[pqk]=')[2], '&', 1) END AS search1,
         len(list_filter(string_split(event_list, ','),
             lambda e: regexp_full_match(trim(e, E' \t\n\r\f\v'), '\+?0*1'))) > 0 AS buys
  FROM hits),
touches AS (SELECT * FROM parsed WHERE domain_name <> 'www.shop.example'),
credited AS (
  SELECT p.hit_id, max(struct_pack(t := o.t, hit_id := o.hit_id)) AS last
  FROM parsed p JOIN touches o
    ON p.ip IS NOT DISTINCT FROM o.ip AND p.user_agent IS NOT DISTINCT FROM o.user_agent
   AND (o.t < p.t OR (o.t = p.t AND o.hit_id <= p.hit_id)) AND p.t - o.t <= 604800
  WHERE p.buys GROUP BY p.hit_id),
revenue AS (
  SELECT hit_id, sum(TRY_CAST(amount AS DECIMAL(20, 2))) AS revenue
  FROM (SELECT hit_id, trim(split_part(unnest(string_split(product_list, ',')), ';', 4), E' \t\n\r\f\v') AS amount
        FROM parsed WHERE buys)
  WHERE regexp_full_match(amount, '[0-9]+(\.[0-9]{0,2})?') GROUP BY hit_id)
SELECT o.domain_name, o.search1, count(*) AS purchases, sum(r.revenue)::DECIMAL(20, 2) AS revenue
FROM parsed p LEFT JOIN credited c USING (hit_id) LEFT JOIN touches o ON o.hit_id = c.last.hit_id
LEFT JOIN revenue r ON r.hit_id = p.hit_id
WHERE p.buys GROUP BY 1, 2
