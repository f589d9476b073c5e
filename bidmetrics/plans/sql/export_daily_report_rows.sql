SELECT regexp_replace(string_split(row_key, ';')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appId, CASE WHEN regexp_full_match(regexp_replace(string_split(row_key, ';')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace(string_split(row_key, ';')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS time, CASE WHEN regexp_full_match(regexp_replace("count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN try_cast(regexp_replace("count", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS count
FROM daily_report_rows
