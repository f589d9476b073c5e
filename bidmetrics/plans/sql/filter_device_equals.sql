SELECT row_key, pid, cg, mpn, mdid FROM tanx_log WHERE mdid = '00000000-0000-0000-0000-000000000000' OR mdid IS NULL
