-- Per-user Chrome files on devices without the machine-wide Chrome program.
WITH f AS (
  SELECT * FROM file_inventory
  WHERE lower(file_name) = 'chrome.exe' AND contains(lower(file_path), '\appdata\local\')
    AND NOT contains(lower(file_path), 'recycle')
    AND NOT contains(lower(file_path), 'temporary internet files')
    AND NOT contains(lower(file_path), 'chrome frame'))
SELECT DISTINCT f.resource_id, d.name AS device_name, 'Chrome' AS browser, f.file_version AS version,
  split_part(f.file_version, '.', 1) AS major_version, d.top_console_user AS user_name,
  f.file_path, 'files' AS source
FROM f JOIN devices d ON d.resource_id = f.resource_id
WHERE f.resource_id IN (SELECT resource_id FROM device_inventory)
  AND f.resource_id NOT IN (SELECT resource_id FROM programs
                            WHERE rtrim(lower(display_name)) = 'google chrome')
