WITH requests AS (
    SELECT 'tanx' AS feed, pid AS app_id, mdid AS device_id, row_key FROM tanx_log
    UNION ALL
    SELECT 'amax', aid, coalesce(mac, did), row_key FROM amax_log
),
named AS (
    SELECT * FROM requests WHERE device_id NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000')
),
used AS (SELECT DISTINCT feed, app_id, device_id FROM named WHERE app_id <> ''),
sizes AS (SELECT feed, app_id, count(*) AS n FROM used GROUP BY ALL),
shared AS (
    SELECT a.feed, a.app_id, b.app_id AS other_id, count(*) AS n
    FROM used a JOIN used b ON a.feed = b.feed AND a.device_id = b.device_id AND a.app_id <> b.app_id GROUP BY ALL
),
likeness AS (
    SELECT s.feed, s.app_id, s.other_id, s.n, s.n / (a.n + b.n - s.n) AS similarity
    FROM shared s JOIN sizes a ON a.feed = s.feed AND a.app_id = s.app_id JOIN sizes b ON b.feed = s.feed AND b.app_id = s.other_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed, app_id ORDER BY similarity DESC, other_id) AS r FROM likeness)
SELECT feed, app_id, CAST(r AS INTEGER) AS rank, other_id AS similar_app_id, n AS shared_devices, similarity FROM ranked WHERE r <= 10
