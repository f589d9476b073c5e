WITH requests AS (
    SELECT 'tanx' AS feed, mdid AS device_id, cg AS categories FROM tanx_log
    UNION ALL
    SELECT 'amax', coalesce(mac, did), acat FROM amax_log
),
known AS (
    SELECT feed, device_id, list_distinct(list_filter(string_split(categories, chr(1)), lambda c: NOT regexp_full_match(c, '[\x00-\x20]*'))) AS items
    FROM requests WHERE device_id NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000')
),
kept AS (SELECT * FROM known WHERE len(items) > 0),
items AS (SELECT feed, device_id, unnest(items) AS category FROM kept),
of_device AS (SELECT feed, device_id, count(*) AS n FROM kept GROUP BY ALL),
of_feed AS (SELECT feed, count(*) AS n FROM kept GROUP BY ALL),
usual AS (SELECT i.feed, category, count(*) / any_value(f.n) AS share FROM items i JOIN of_feed f USING (feed) GROUP BY ALL),
own AS (SELECT i.feed, i.device_id, category, count(*) AS requests, count(*) / any_value(d.n) AS share FROM items i JOIN of_device d USING (feed, device_id) GROUP BY ALL)
SELECT o.feed, o.device_id, o.category, o.requests, o.share, o.share / u.share AS lift FROM own o JOIN usual u USING (feed, category)
