SELECT row_key, name, start, "end" FROM campaign_windows
WHERE name = 'test' OR name IS NULL
   OR "end" = '2026-01-01' OR "end" IS NULL
   OR start = '2025-12-01' OR start IS NULL
