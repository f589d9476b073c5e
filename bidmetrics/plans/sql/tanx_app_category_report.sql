WITH rows AS (
    SELECT coalesce(pid, '') AS app_id, coalesce(mpn, '') AS package,
           unnest(string_split(cg, chr(1))) AS category
    FROM tanx_log
    WHERE pid IS NOT NULL OR cg IS NOT NULL OR mpn IS NOT NULL
)
SELECT app_id, category, package, count(*)::BIGINT AS count
FROM rows
WHERE NOT regexp_full_match(category, '[\x00-\x20]*')
GROUP BY app_id, category, package
