WITH requests AS (
    SELECT 'tanx' AS feed, pid AS app_id, mdid AS device_id, row_key FROM tanx_log
    UNION ALL
    SELECT 'amax', aid, coalesce(mac, did), row_key FROM amax_log
),
named AS (
    SELECT * FROM requests WHERE device_id NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000')
),
timed AS (
    SELECT *, try_cast(substr(row_key, 33) AS BIGINT) AS event_ms FROM named
    WHERE regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000
),
marked AS (
    SELECT *, coalesce(event_ms - lag(event_ms) OVER w >= 1800000, true) AS starts
    FROM timed WINDOW w AS (PARTITION BY feed, device_id ORDER BY event_ms, row_key)
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY feed, device_id ORDER BY event_ms, row_key ROWS UNBOUNDED PRECEDING) AS session FROM marked
),
sessions AS (
    SELECT feed, device_id, session, min(event_ms) AS start_ms, max(event_ms) - min(event_ms) AS ms,
        max(coalesce(app_id, '')) FILTER (starts) AS entry_app, list(DISTINCT coalesce(app_id, '')) AS apps
    FROM numbered GROUP BY ALL
),
touched AS (SELECT feed, start_ms, ms, entry_app, unnest(apps) AS app_id FROM sessions)
SELECT feed, CAST((make_timestamp(start_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, app_id,
    count(*) AS sessions, count(*) FILTER (app_id = entry_app) AS entries, sum(ms) / (1000 * count(*)) AS mean_seconds
FROM touched GROUP BY ALL
