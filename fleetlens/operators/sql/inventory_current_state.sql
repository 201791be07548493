-- Latest snapshot per device with list sizes.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1)
SELECT resource_id, collected_at, os.caption AS caption, os.build_number AS build_number,
  hardware.make AS make, hardware.model AS model,
  coalesce(len(adapters), 0)::INT AS adapters, coalesce(len(volumes), 0)::INT AS volumes,
  coalesce(len(pnp_devices), 0)::INT AS pnp_devices,
  coalesce(len(installed_drivers), 0)::INT AS installed_drivers
FROM snap
