SELECT count(*)::BIGINT AS row_count FROM tanx_log WHERE pid IS NOT NULL OR mdid IS NOT NULL
