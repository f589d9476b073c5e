SELECT row_key, aid, acat, abundle, did, mac FROM amax_log WHERE NOT starts_with(row_key, chr(2))
