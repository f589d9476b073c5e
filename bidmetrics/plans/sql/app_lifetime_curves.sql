WITH requests AS (
    SELECT 'tanx' AS feed, pid AS app_id, mdid AS device_id, row_key FROM tanx_log
    UNION ALL
    SELECT 'amax', aid, coalesce(mac, did), row_key FROM amax_log
),
dated AS (
    SELECT feed, app_id, device_id,
        CAST((make_timestamp(try_cast(substr(row_key, 33) AS BIGINT) * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day
    FROM requests
    WHERE app_id <> '' AND device_id NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000')
        AND regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000
),
totals AS (SELECT feed, day, count(*) AS n FROM dated GROUP BY ALL),
busy AS (
    SELECT feed, min(day) AS first_day, max(day) AS last_day
    FROM totals t WHERE 10 * n >= (SELECT max(n) FROM totals o WHERE o.feed = t.feed) GROUP BY feed
),
lives AS (
    SELECT feed, app_id, device_id, max(day) - min(day) AS lifetime, any_value(last_day) - max(day) > 28 AS stopped
    FROM dated JOIN busy USING (feed) WHERE day BETWEEN first_day AND last_day GROUP BY ALL
),
ends AS (SELECT feed, app_id, lifetime, count(*) AS stopped FROM lives WHERE stopped GROUP BY ALL),
risks AS (
    SELECT e.*, (SELECT count(*) FROM lives l WHERE l.feed = e.feed AND l.app_id = e.app_id AND l.lifetime >= e.lifetime) AS at_risk FROM ends e
)
SELECT feed, app_id, CAST(lifetime AS INTEGER) AS lifetime, at_risk, stopped,
    product(1 - stopped / at_risk) OVER (PARTITION BY feed, app_id ORDER BY lifetime) AS kept
FROM risks
