-- Whole days from last boot to the device clock, offsets ignored.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
p AS (
  SELECT resource_id,
    try_strptime(substr(os.last_boot, 1, 21), '%Y%m%d%H%M%S.%f') AS last_boot,
    try_strptime(substr(os.local_time, 1, 21), '%Y%m%d%H%M%S.%f') AS local_time
  FROM snap)
SELECT resource_id, last_boot, local_time,
  floor(date_diff('second', last_boot, local_time) / 86400)::INT AS days
FROM p
