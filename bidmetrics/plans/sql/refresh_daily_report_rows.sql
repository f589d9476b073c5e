WITH fresh AS (
    SELECT epoch_ms(CAST(day AS TIMESTAMP) AT TIME ZONE 'Asia/Shanghai')::VARCHAR || ';' || app_id AS row_key, count::VARCHAR AS count
    FROM (WITH timed AS (
    SELECT pid AS app_id, CASE WHEN regexp_full_match(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+') AND try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) < 253402214400000 THEN try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS event_ms
    FROM tanx_log
    WHERE pid IS NOT NULL
)
SELECT CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, app_id, count(*)::BIGINT AS count
FROM timed
WHERE event_ms IS NOT NULL
GROUP BY 1, 2) AS d
)
SELECT row_key, count FROM fresh
UNION ALL
SELECT row_key, count FROM daily_report_rows WHERE row_key NOT IN (SELECT row_key FROM fresh)
