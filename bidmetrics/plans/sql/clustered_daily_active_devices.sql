WITH RECURSIVE pairs AS (
    SELECT DISTINCT
        CASE WHEN did IS NOT NULL AND did NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000') THEN did END AS did,
        CASE WHEN mac IS NOT NULL AND mac NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000') THEN mac END AS mac
    FROM amax_log
),
nodes AS (
    SELECT DISTINCT 'did' AS kind, did AS value FROM pairs WHERE did IS NOT NULL
    UNION
    SELECT DISTINCT 'mac' AS kind, mac AS value FROM pairs WHERE mac IS NOT NULL
),
edges AS (
    SELECT 'did' AS src_kind, did AS src_value, 'mac' AS dst_kind, mac AS dst_value FROM pairs WHERE did IS NOT NULL AND mac IS NOT NULL
    UNION
    SELECT 'mac', mac, 'did', did FROM pairs WHERE did IS NOT NULL AND mac IS NOT NULL
),
reach(kind, value, root_value, root_kind) AS (
    SELECT kind, value, value, kind FROM nodes
    UNION
    SELECT e.dst_kind, e.dst_value, r.root_value, r.root_kind
    FROM reach r JOIN edges e ON e.src_kind = r.kind AND e.src_value = r.value
),
labelled AS (
    SELECT kind, value, min((root_value, root_kind)) AS label FROM reach GROUP BY kind, value
),
timed AS (
    SELECT coalesce(aid, '') AS app_id,
           CASE WHEN mac IS NOT NULL AND mac NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000') THEN 'mac'
                WHEN did IS NOT NULL AND did NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000') THEN 'did' END AS kind,
           CASE WHEN mac IS NOT NULL AND mac NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000') THEN mac
                WHEN did IS NOT NULL AND did NOT IN ('', '02:00:00:00:00:00', '00000000-0000-0000-0000-000000000000') THEN did END AS value,
           CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms
    FROM amax_log
    WHERE aid IS NOT NULL OR did IS NOT NULL OR mac IS NOT NULL
),
days AS (
    SELECT CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day, t.app_id, coalesce(l.label, ('', '')) AS device_id
    FROM timed t LEFT JOIN labelled l ON l.kind = t.kind AND l.value = t.value
    WHERE t.event_ms IS NOT NULL
)
SELECT day, app_id, count(DISTINCT device_id)::BIGINT AS count FROM days GROUP BY day, app_id
