SELECT 'tanx' AS feed, row_key, coalesce(pid, '') AS app_id, coalesce(cg, '') AS categories, coalesce(mpn, '') AS package, coalesce(mdid, '') AS device_id FROM tanx_log
UNION ALL
SELECT 'amax' AS feed, row_key, coalesce(aid, '') AS app_id, coalesce(acat, '') AS categories, coalesce(abundle, '') AS package, coalesce(mac, did, '') AS device_id FROM amax_log
