SELECT row_key, pid, cg, mpn, mdid FROM tanx_log WHERE NOT starts_with(row_key, chr(2))
