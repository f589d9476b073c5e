WITH timed AS (
    SELECT coalesce(pid, '') AS app_id, coalesce(mdid, '') AS device_id, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms
    FROM tanx_log
    WHERE (pid IS NOT NULL OR mdid IS NOT NULL)
),
days AS (
    SELECT CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, app_id, device_id FROM timed WHERE event_ms IS NOT NULL
)
SELECT DISTINCT day, app_id, device_id FROM days
