-- Normalised hardware facts per device.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1)
SELECT resource_id, trim(hardware.make) AS make,
  CASE WHEN upper(trim(hardware.make)) = 'LENOVO' AND trim(coalesce(hardware.product_version, '')) <> ''
       THEN trim(hardware.product_version) ELSE trim(hardware.model) END AS model,
  trim(hardware.serial) AS serial, trim(hardware.uuid) AS uuid,
  floor(hardware.memory_bytes / 1048576)::BIGINT AS memory_mib,
  CASE WHEN upper(hardware.architecture) = 'AMD64' THEN 'X64' ELSE upper(hardware.architecture) END AS architecture,
  CASE hardware.cpu_architecture WHEN 0 THEN 'X86' WHEN 6 THEN 'IA64' WHEN 9 THEN 'X64' END AS capable_architecture,
  coalesce(len(battery_statuses) > 0 AND len(list_filter(battery_statuses, lambda b: b = 2)) = 0, false) AS on_battery
FROM snap
