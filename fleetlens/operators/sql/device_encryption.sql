-- Encryption state; method and type from the last protected volume.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
v AS (
  SELECT resource_id, list_filter(coalesce(volumes, []),
         lambda x: x.protection_status IS NOT NULL AND x.protection_status <> 0) AS p
  FROM snap)
SELECT resource_id, len(p) > 0 AS encrypted,
  CASE WHEN len(p) = 0 THEN 'N/A' ELSE coalesce(CASE p[-1].method
    WHEN 0 THEN 'UNSPECIFIED' WHEN 1 THEN 'AES_128_WITH_DIFFUSER' WHEN 2 THEN 'AES_256_WITH_DIFFUSER'
    WHEN 3 THEN 'AES_128' WHEN 4 THEN 'AES_256' WHEN 5 THEN 'HARDWARE_ENCRYPTION'
    WHEN 6 THEN 'AES_256' WHEN 7 THEN 'XTS_AES_256' END, 'N/A') END AS method,
  CASE WHEN len(p) = 0 THEN 'N/A'
       WHEN p[-1].status_return IS NULL OR p[-1].status_return <> 0 THEN 'Unknown'
       WHEN p[-1].flags = 1 THEN 'Used Space Only Encrypted'
       ELSE 'Full Disk Encryption' END AS type
FROM v
