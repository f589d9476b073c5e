SELECT row_key, 'br' AS family, 'pid' AS qualifier, pid AS value FROM tanx_log WHERE pid IS NOT NULL
UNION ALL SELECT row_key, 'br', 'cg', cg FROM tanx_log WHERE cg IS NOT NULL
UNION ALL SELECT row_key, 'br', 'mpn', mpn FROM tanx_log WHERE mpn IS NOT NULL
UNION ALL SELECT row_key, 'br', 'mdid', mdid FROM tanx_log WHERE mdid IS NOT NULL
