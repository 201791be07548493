-- Browsers among installed programs.
SELECT DISTINCT p.resource_id, d.name AS device_name,
  CASE WHEN lower(p.display_name) LIKE '%firefox%' THEN 'Firefox'
       WHEN lower(p.display_name) LIKE '%chrome%' THEN 'Chrome'
       WHEN lower(p.display_name) LIKE '%opera%' THEN 'Opera'
       WHEN lower(p.display_name) LIKE '%safari%' THEN 'Safari' END AS browser,
  p.version, split_part(p.version, '.', 1) AS major_version,
  d.top_console_user AS user_name, NULL::VARCHAR AS file_path, 'programs' AS source
FROM programs p JOIN devices d ON d.resource_id = p.resource_id
WHERE (lower(p.display_name) LIKE '%firefox%' AND lower(p.publisher) LIKE '%mozilla%')
   OR (lower(p.display_name) LIKE '%safari%' AND lower(p.publisher) LIKE '%apple%')
   OR (lower(p.display_name) LIKE '%opera%' AND lower(p.publisher) LIKE '%opera%')
   OR rtrim(lower(p.display_name)) = 'google chrome'
