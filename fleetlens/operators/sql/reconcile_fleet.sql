-- Every computer known to the site or the directory, and the first thing wrong with it.
WITH site AS (
  SELECT upper(trim(d.name)) AS name, count(DISTINCT d.resource_id) AS devices, max(i.collected_at) AS last_inventory
  FROM devices d LEFT JOIN device_inventory i USING (resource_id) GROUP BY 1),
directory AS (
  SELECT upper(trim(name)) AS name, count(*) AS directory_entries,
    bool_or(coalesce(account_control & 2 = 0, false)) AS enabled, max(last_logon) AS last_logon
  FROM directory_objects WHERE list_contains(list_transform(object_class, lambda x: lower(x)), 'computer') GROUP BY 1),
both_sides AS (
  SELECT name, coalesce(devices, 0) AS devices, coalesce(directory_entries, 0) AS directory_entries,
    coalesce(enabled, false) AS enabled, last_logon, last_inventory
  FROM site FULL JOIN directory USING (name))
SELECT *, CASE WHEN directory_entries = 0 THEN 'not_in_directory' WHEN NOT enabled THEN 'disabled'
  WHEN last_logon IS NULL OR last_logon < TIMESTAMP '2024-01-01' THEN 'inactive' WHEN devices = 0 THEN 'unmanaged'
  WHEN last_inventory IS NULL THEN 'no_inventory' ELSE 'ok' END AS finding
FROM both_sides
