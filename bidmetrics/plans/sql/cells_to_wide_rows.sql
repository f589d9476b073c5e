WITH winners AS (
    SELECT row_key, qualifier, arg_max(value, (cell_ts, value)) AS value
    FROM log_cells
    WHERE family = 'br' AND qualifier IN ('pid', 'cg', 'mpn', 'mdid')
    GROUP BY row_key, qualifier
),
wide AS (
    SELECT row_key,
           max(CASE WHEN qualifier = 'pid' THEN value END) AS pid,
           max(CASE WHEN qualifier = 'cg' THEN value END) AS cg,
           max(CASE WHEN qualifier = 'mpn' THEN value END) AS mpn,
           max(CASE WHEN qualifier = 'mdid' THEN value END) AS mdid,
           max(CASE WHEN qualifier = 'pid' THEN 1 END) AS has_pid,
           max(CASE WHEN qualifier = 'cg' THEN 1 END) AS has_cg,
           max(CASE WHEN qualifier = 'mpn' THEN 1 END) AS has_mpn,
           max(CASE WHEN qualifier = 'mdid' THEN 1 END) AS has_mdid
    FROM winners GROUP BY row_key
)
SELECT row_key, pid, cg, mpn, mdid FROM wide
