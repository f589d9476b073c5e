WITH timed AS (
    SELECT 'tanx' AS feed, coalesce(pid, '') AS app_id, coalesce(mdid, '') AS device_id, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms
    FROM tanx_log WHERE pid IS NOT NULL OR mdid IS NOT NULL
    UNION ALL
    SELECT 'amax' AS feed, coalesce(aid, '') AS app_id, coalesce(mac, did, '') AS device_id, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms
    FROM amax_log WHERE aid IS NOT NULL OR mac IS NOT NULL OR did IS NOT NULL
),
weeks AS (
    SELECT DISTINCT feed, app_id, device_id, CAST(date_trunc('week', day) AS DATE) AS week
    FROM (SELECT *, CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day FROM timed WHERE event_ms IS NOT NULL)
),
cohorts AS (SELECT feed, app_id, device_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT feed, app_id, cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
counts AS (
    SELECT feed, app_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS devices
    FROM weeks JOIN cohorts USING (feed, app_id, device_id) GROUP BY ALL
)
SELECT feed, app_id, cohort_week, weeks_later, cohort_size, devices, devices / cohort_size AS retention
FROM counts JOIN sizes USING (feed, app_id, cohort_week)
