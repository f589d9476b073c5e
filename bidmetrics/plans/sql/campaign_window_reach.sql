WITH timed AS (
    SELECT 'tanx' AS feed, coalesce(mdid, '') AS device_id, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms FROM tanx_log
    UNION ALL
    SELECT 'amax' AS feed, coalesce(mac, did, '') AS device_id, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms FROM amax_log
),
days AS (SELECT feed, device_id, CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day FROM timed WHERE event_ms IS NOT NULL),
texts AS (
    SELECT row_key, name, regexp_replace("start", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s,
           regexp_replace("end", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS e
    FROM campaign_windows
),
windows AS (
    SELECT row_key, name,
           CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s AS DATE)
                WHEN regexp_full_match(s, '[0-9]{8}') THEN try_cast(s[1:4] || '-' || s[5:6] || '-' || s[7:8] AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(e AS DATE)
                WHEN regexp_full_match(e, '[0-9]{8}') THEN try_cast(e[1:4] || '-' || e[5:6] || '-' || e[7:8] AS DATE) END AS last_day
    FROM texts
)
SELECT w.row_key, f.feed, w.name,
       CASE WHEN first_day IS NOT NULL AND last_day IS NOT NULL THEN count(d.day) END AS requests,
       CASE WHEN first_day IS NOT NULL AND last_day IS NOT NULL THEN count(DISTINCT d.device_id) END AS devices
FROM windows w CROSS JOIN (VALUES ('tanx'), ('amax')) f(feed)
LEFT JOIN days d ON d.feed = f.feed AND d.day BETWEEN w.first_day AND w.last_day
GROUP BY w.row_key, f.feed, w.name, first_day, last_day
