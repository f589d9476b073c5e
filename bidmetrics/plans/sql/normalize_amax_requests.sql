SELECT row_key, coalesce(aid, '') AS app_id, coalesce(acat, '') AS categories, coalesce(abundle, '') AS package, coalesce(mac, did, '') AS device_id FROM amax_log
