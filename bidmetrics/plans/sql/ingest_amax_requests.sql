WITH n AS (SELECT row_key, coalesce(aid, '') AS app_id, coalesce(acat, '') AS categories, coalesce(abundle, '') AS package, coalesce(mac, did, '') AS device_id FROM amax_log),
t AS (SELECT *, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms FROM n)
SELECT row_key, app_id, categories, package, device_id, event_ms, CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day
FROM t WHERE event_ms IS NOT NULL
