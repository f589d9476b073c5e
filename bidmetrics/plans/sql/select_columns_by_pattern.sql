SELECT row_key, mdid FROM tanx_log WHERE mdid IS NOT NULL
