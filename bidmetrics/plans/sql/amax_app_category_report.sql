WITH rows AS (
    SELECT coalesce(aid, '') AS app_id, coalesce(abundle, '') AS package,
           unnest(string_split(acat, chr(1))) AS category
    FROM amax_log
    WHERE aid IS NOT NULL OR acat IS NOT NULL OR abundle IS NOT NULL
)
SELECT app_id, category, package, count(*)::BIGINT AS count
FROM rows
WHERE NOT regexp_full_match(category, '[\x00-\x20]*')
GROUP BY app_id, category, package
