SELECT row_key, pid, cg, mpn, mdid FROM tanx_log WHERE starts_with(row_key, chr(2))
