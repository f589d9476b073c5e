SELECT regexp_replace(string_split(row_key, ';')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appId, regexp_replace(string_split(row_key, ';')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS catcode, regexp_replace(string_split(row_key, ';')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS apppackage
FROM category_report_rows
