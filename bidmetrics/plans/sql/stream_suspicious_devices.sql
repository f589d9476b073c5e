WITH requests AS (
    SELECT 'tanx' AS feed, mdid AS device_id, row_key FROM tanx_log
    UNION ALL
    SELECT 'amax', coalesce(mac, did), row_key FROM amax_log
),
timed AS (
    SELECT feed, device_id, row_key, try_cast(substr(row_key, 33) AS BIGINT) AS event_ms FROM requests
    WHERE device_id NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000')
        AND regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000
),
placed AS (SELECT *, row_number() OVER (PARTITION BY feed, device_id ORDER BY event_ms, row_key) AS place FROM timed),
crowds AS (
    SELECT a.feed, a.device_id, a.place AS first, b.place AS last, a.event_ms AS start_ms, b.event_ms AS end_ms
    FROM placed a JOIN placed b ON a.feed = b.feed AND a.device_id = b.device_id AND b.place = a.place + 2
    WHERE b.event_ms - a.event_ms < 3600000
),
marked AS (SELECT *, coalesce(first > lag(last) OVER (PARTITION BY feed, device_id ORDER BY first), true) AS starts FROM crowds),
numbered AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY feed, device_id ORDER BY first) AS burst FROM marked)
SELECT feed, device_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms, max(last) - min(first) + 1 AS requests
FROM numbered GROUP BY feed, device_id, burst
