WITH timed AS (
    SELECT aid AS app_id, CASE WHEN regexp_full_match(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+') AND try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) < 253402214400000 THEN try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS event_ms
    FROM amax_log
    WHERE aid IS NOT NULL
)
SELECT CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, app_id, count(*)::BIGINT AS count
FROM timed
WHERE event_ms IS NOT NULL
GROUP BY 1, 2
