WITH t AS (SELECT row_key, CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END AS event_ms FROM tanx_log)
SELECT row_key, event_ms FROM t WHERE event_ms IS NOT NULL
