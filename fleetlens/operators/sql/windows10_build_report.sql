-- Windows 10 devices with build, release and primary user.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
u AS (
  SELECT lower(unique_user_name) AS k, full_name, mail FROM users
  QUALIFY row_number() OVER (PARTITION BY lower(unique_user_name) ORDER BY unique_user_name) = 1)
SELECT d.resource_id, d.name, snap.os.caption AS caption, snap.os.build_number AS build_number,
  coalesce(CASE snap.os.build_number WHEN '10240' THEN '1507' WHEN '10586' THEN '1511'
    WHEN '14393' THEN '1607' WHEN '15063' THEN '1703' WHEN '16299' THEN '1709'
    WHEN '17134' THEN '1803' WHEN '17763' THEN '1809' WHEN '18362' THEN '1903' END, '????') AS release,
  d.top_console_user, u.full_name, u.mail
FROM devices d
JOIN snap ON snap.resource_id = d.resource_id
LEFT JOIN u ON u.k = lower(d.top_console_user)
WHERE starts_with(lower(snap.os.caption), 'microsoft windows 10')
