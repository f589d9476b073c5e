WITH fresh AS (
    SELECT epoch_ms(CAST(period_start AS TIMESTAMP) AT TIME ZONE 'Asia/Shanghai')::VARCHAR || ';' || grain || ';' || app_id AS row_key, count::VARCHAR AS count
    FROM (WITH timed AS (
    SELECT coalesce(pid, '') AS app_id, coalesce(mdid, '') AS device_id, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms
    FROM tanx_log
    WHERE (pid IS NOT NULL OR mdid IS NOT NULL)
),
days AS (
    SELECT CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, app_id, device_id FROM timed WHERE event_ms IS NOT NULL
),
periods AS (
    SELECT 'week' AS grain, CAST(date_trunc('week', day) AS DATE) AS period_start, * FROM days
    UNION ALL
    SELECT 'month' AS grain, CAST(date_trunc('month', day) AS DATE) AS period_start, * FROM days
)
SELECT period_start, grain, app_id, count(DISTINCT device_id)::BIGINT AS count
FROM periods
GROUP BY period_start, grain, app_id) AS p
)
SELECT row_key, count FROM fresh
UNION ALL
SELECT row_key, count FROM period_report_rows WHERE row_key NOT IN (SELECT row_key FROM fresh)
