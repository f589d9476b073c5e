WITH timed AS (
    SELECT 'tanx' AS feed, coalesce(pid, '') AS app_id, coalesce(mdid, '') AS device_id, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms FROM tanx_log WHERE (pid IS NOT NULL OR mdid IS NOT NULL)
    UNION ALL
    SELECT 'amax' AS feed, coalesce(aid, '') AS app_id, coalesce(mac, did, '') AS device_id, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms FROM amax_log WHERE (aid IS NOT NULL OR did IS NOT NULL OR mac IS NOT NULL)
),
days AS (SELECT feed, CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, app_id, device_id FROM timed WHERE event_ms IS NOT NULL),
periods AS (
    SELECT 'week' AS grain, CAST(date_trunc('week', day) AS DATE) AS period_start, * FROM days
    UNION ALL
    SELECT 'month' AS grain, CAST(date_trunc('month', day) AS DATE) AS period_start, * FROM days
)
SELECT feed, period_start, grain, app_id, count(DISTINCT device_id)::BIGINT AS count
FROM periods GROUP BY feed, period_start, grain, app_id
