SELECT row_key, coalesce(pid, '') AS app_id, coalesce(cg, '') AS categories, coalesce(mpn, '') AS package, coalesce(mdid, '') AS device_id FROM tanx_log
