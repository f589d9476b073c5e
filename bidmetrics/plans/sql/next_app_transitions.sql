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
followed AS (
    SELECT feed, device_id, app_id, lead(app_id) OVER (PARTITION BY feed, device_id ORDER BY event_ms, row_key) AS next_app_id
    FROM timed WHERE app_id <> ''
),
counted AS (
    SELECT feed, app_id, next_app_id, count(*) AS transitions, count(DISTINCT device_id) AS devices
    FROM followed WHERE app_id <> next_app_id GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY feed, app_id) AS share FROM counted
