WITH parts AS (
    SELECT row_key, coalesce(pid, '') AS app_id, coalesce(mpn, '') AS package, string_split(cg, chr(1)) AS items
    FROM tanx_log WHERE cg IS NOT NULL
),
numbered AS (
    SELECT row_key, app_id, package, items, unnest(generate_series(1, len(items))) AS i FROM parts
),
items AS (SELECT row_key, i::INTEGER AS item_index, app_id, package, items[i] AS category FROM numbered)
SELECT row_key, item_index, app_id, package, category FROM items WHERE NOT regexp_full_match(category, '[\x00-\x20]*')
