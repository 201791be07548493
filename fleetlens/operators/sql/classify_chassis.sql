-- Laptop, desktop and server flags from each enclosure's first chassis code.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
codes AS (
  SELECT resource_id,
         list_filter(list_transform(coalesce(enclosures, []), lambda e: e.chassis_types[1]),
                     lambda c: c IS NOT NULL AND c NOT IN (12, 21)) AS c
  FROM snap)
SELECT resource_id,
  coalesce(len(list_filter(c, lambda x: x IN (8, 9, 10, 11, 14, 18, 30, 31, 32))) > 0, false) AS is_laptop,
  coalesce(len(list_filter(c, lambda x: x IN (3, 4, 5, 6, 7, 13, 15, 16, 35, 36))) > 0, false) AS is_desktop,
  coalesce(len(list_filter(c, lambda x: x IN (23, 28))) > 0, false) AS is_server
FROM codes
