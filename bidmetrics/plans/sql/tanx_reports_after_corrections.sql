WITH winners AS (
    SELECT row_key, qualifier, arg_max(value, (cell_ts, value)) AS value FROM log_cells
    WHERE family = 'br' AND qualifier IN ('pid', 'cg', 'mpn', 'mdid') GROUP BY ALL
),
written AS (
    SELECT row_key, max(value) FILTER (qualifier = 'pid') AS pid, max(value) FILTER (qualifier = 'cg') AS cg,
        max(value) FILTER (qualifier = 'mpn') AS mpn, max(value) FILTER (qualifier = 'mdid') AS mdid
    FROM winners GROUP BY row_key
),
merged AS (
    SELECT coalesce(w.row_key, t.row_key) AS row_key, coalesce(w.pid, t.pid) AS pid, coalesce(w.cg, t.cg) AS cg,
        coalesce(w.mpn, t.mpn) AS mpn, coalesce(w.mdid, t.mdid) AS mdid
    FROM tanx_log t FULL JOIN written w ON t.row_key = w.row_key
),
logs AS (
    SELECT false AS updated, row_key, pid, cg, mpn, mdid FROM tanx_log
    UNION ALL
    SELECT true, row_key, pid, cg, mpn, mdid FROM merged
    WHERE row_key NOT IN (SELECT row_key FROM row_picks WHERE action = 'delete') AND NOT starts_with(row_key, chr(2))
),
suffixes AS (
    SELECT *, substr(row_key, 33) AS strict, regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS loose FROM logs
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(strict, '[0-9]+') AND try_cast(strict AS BIGINT) < 253402214400000 THEN CAST((make_timestamp(try_cast(strict AS BIGINT) * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) END AS day,
        CASE WHEN regexp_full_match(loose, '[0-9]+') AND try_cast(loose AS BIGINT) < 253402214400000 THEN CAST((make_timestamp(try_cast(loose AS BIGINT) * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) END AS loose_day
    FROM suffixes
),
items AS (
    SELECT updated, coalesce(pid, '') AS app_id, unnest(string_split(cg, chr(1))) AS category, coalesce(mpn, '') AS package FROM logs
),
devices AS (
    SELECT DISTINCT updated, day, coalesce(pid, '') AS app_id, coalesce(mdid, '') AS device_id
    FROM timed WHERE day IS NOT NULL AND (pid IS NOT NULL OR mdid IS NOT NULL)
),
periods AS (
    SELECT *, 'week' AS grain, CAST(date_trunc('week', day) AS DATE) AS period_start FROM devices
    UNION ALL
    SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM devices
),
counts AS (
    SELECT updated, 'app_category' AS report, NULL::DATE AS period_start, NULL::VARCHAR AS grain, app_id, category, package, count(*) AS n
    FROM items WHERE NOT regexp_full_match(category, '[\x00-\x20]*') GROUP BY ALL
    UNION ALL
    SELECT updated, 'daily_requests', loose_day, 'day', pid, NULL, NULL, count(*) FROM timed WHERE pid IS NOT NULL AND loose_day IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT updated, 'daily_active_devices', day, 'day', app_id, NULL, NULL, count(*) FROM devices GROUP BY ALL
    UNION ALL
    SELECT updated, 'period_active_devices', period_start, grain, app_id, NULL, NULL, count(DISTINCT device_id) FROM periods GROUP BY ALL
    UNION ALL
    SELECT updated, 'period_device_days', period_start, grain, app_id, NULL, NULL, count(*) FROM periods GROUP BY ALL
),
changes AS (
    SELECT report, period_start, grain, app_id, category, package, max(n) FILTER (NOT updated) AS old_count, max(n) FILTER (updated) AS new_count
    FROM counts GROUP BY ALL
)
SELECT * FROM changes WHERE old_count IS DISTINCT FROM new_count
