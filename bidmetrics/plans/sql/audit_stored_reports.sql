WITH categories AS (
WITH rows AS (
    SELECT coalesce(pid, '') AS app_id, coalesce(mpn, '') AS package,
           unnest(string_split(cg, chr(1))) AS category
    FROM tanx_log
    WHERE pid IS NOT NULL OR cg IS NOT NULL OR mpn IS NOT NULL
)
SELECT app_id, category, package, count(*)::BIGINT AS count
FROM rows
WHERE NOT regexp_full_match(category, '[\x00-\x20]*')
GROUP BY app_id, category, package
),
daily AS (
WITH timed AS (
    SELECT pid AS app_id, CASE WHEN regexp_full_match(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+') AND try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) < 253402214400000 THEN try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS event_ms
    FROM tanx_log
    WHERE pid IS NOT NULL
)
SELECT CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, app_id, count(*)::BIGINT AS count
FROM timed
WHERE event_ms IS NOT NULL
GROUP BY 1, 2
),
periods_active AS (
WITH timed AS (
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
GROUP BY period_start, grain, app_id
),
fresh AS (
    SELECT 'app_category' AS report, app_id || ';' || category || ';' || package AS row_key, count AS log_count
    FROM categories WHERE NOT contains(app_id || category || package, ';')
    UNION ALL
    SELECT 'daily_requests', CAST(epoch_ms(CAST(day AS TIMESTAMP) AT TIME ZONE 'Asia/Shanghai') AS VARCHAR) || ';' || app_id, count FROM daily WHERE NOT contains(app_id, ';')
    UNION ALL
    SELECT 'period_active_devices', CAST(epoch_ms(CAST(period_start AS TIMESTAMP) AT TIME ZONE 'Asia/Shanghai') AS VARCHAR) || ';' || grain || ';' || app_id, count
    FROM periods_active WHERE NOT contains(app_id, ';')
),
stored AS (
    SELECT 'app_category' AS report, row_key, count AS stored_count FROM category_report_rows
    UNION ALL SELECT 'daily_requests', row_key, count FROM daily_report_rows
    UNION ALL SELECT 'period_active_devices', row_key, count FROM period_report_rows
),
compared AS (
    SELECT report, row_key, stored_count, log_count,
           regexp_replace(stored_count, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS digits
    FROM stored FULL JOIN fresh USING (report, row_key)
)
SELECT report, row_key,
       CASE WHEN stored_count IS NULL THEN 'missing' WHEN log_count IS NULL THEN 'orphan' ELSE 'different' END AS status,
       stored_count, log_count
FROM compared
WHERE stored_count IS NULL OR log_count IS NULL
   OR (CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN try_cast(digits AS BIGINT) END) IS DISTINCT FROM log_count
