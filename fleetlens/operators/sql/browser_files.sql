-- Internet Explorer and per-user Chrome executables in file inventory.
WITH f AS (
  SELECT *, CASE
    WHEN lower(file_name) = 'iexplore.exe' AND contains(lower(file_path), '\program files')
         AND NOT contains(lower(file_path), 'recycle') THEN 'Internet Explorer'
    WHEN lower(file_name) = 'chrome.exe' AND contains(lower(file_path), '\appdata\local\')
         AND NOT contains(lower(file_path), 'recycle')
         AND NOT contains(lower(file_path), 'temporary internet files')
         AND NOT contains(lower(file_path), 'chrome frame') THEN 'Chrome' END AS browser
  FROM file_inventory)
SELECT DISTINCT f.resource_id, d.name AS device_name, f.browser, f.file_version AS version,
  split_part(f.file_version, '.', 1) AS major_version, d.top_console_user AS user_name,
  f.file_path, 'files' AS source
FROM f JOIN devices d ON d.resource_id = f.resource_id
WHERE f.browser IS NOT NULL
  AND f.resource_id IN (SELECT resource_id FROM device_inventory)
