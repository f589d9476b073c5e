WITH c AS (
    SELECT 'tanx' AS feed,
           CASE WHEN starts_with(row_key, chr(2)) THEN 'junk'
                WHEN length(row_key) <= 32 THEN 'short'
                WHEN CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END IS NOT NULL THEN 'timed'
                WHEN CASE WHEN regexp_full_match(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+') AND try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) < 253402214400000 THEN try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END IS NOT NULL THEN 'padded'
                ELSE 'bad' END AS key_class
    FROM tanx_log
    UNION ALL
    SELECT 'amax' AS feed,
           CASE WHEN starts_with(row_key, chr(2)) THEN 'junk'
                WHEN length(row_key) <= 32 THEN 'short'
                WHEN CASE WHEN regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000 THEN try_cast(substr(row_key, 33) AS BIGINT) END IS NOT NULL THEN 'timed'
                WHEN CASE WHEN regexp_full_match(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+') AND try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) < 253402214400000 THEN try_cast(regexp_replace(substr(row_key, 33), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END IS NOT NULL THEN 'padded'
                ELSE 'bad' END AS key_class
    FROM amax_log
)
SELECT feed, key_class, count(*)::BIGINT AS rows FROM c GROUP BY feed, key_class
