-- Hardware IDs of present devices, plus the braced extra IDs.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
p AS (SELECT resource_id, unnest(pnp_devices) AS d FROM snap),
i AS (SELECT resource_id, unnest(d.hardware_ids) AS id FROM p WHERE d.present = true)
SELECT DISTINCT resource_id, id AS hardware_id FROM i WHERE contains(id, '\')
UNION
SELECT resource_id, split_part(id, '\', 2) FROM i WHERE contains(id, '\') AND contains(id, '{')
