SELECT 'category_report_rows' AS table_name, count("count")::BIGINT AS row_count FROM category_report_rows
UNION ALL
SELECT 'daily_report_rows', count("count")::BIGINT FROM daily_report_rows
UNION ALL
SELECT 'period_report_rows', count("count")::BIGINT FROM period_report_rows
