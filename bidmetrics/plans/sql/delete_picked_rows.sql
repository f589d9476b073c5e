SELECT row_key, pid, cg, mpn, mdid FROM tanx_log
WHERE row_key NOT IN (SELECT row_key FROM row_picks WHERE action = 'delete')
