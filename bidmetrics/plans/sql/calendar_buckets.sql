WITH t AS (SELECT row_key, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms FROM tanx_log),
d AS (SELECT row_key, event_ms, CAST((make_timestamp(event_ms * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS DATE) AS day FROM t WHERE event_ms IS NOT NULL)
SELECT row_key, event_ms, day, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(date_trunc('month', day) AS DATE) AS month_start FROM d
