-- Pending restart from four signals; missing signals are false.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1)
SELECT resource_id,
  coalesce(reboot.servicing, false) OR coalesce(reboot.update_agent, false)
    OR coalesce(reboot.file_renames, false) OR coalesce(reboot.client, false) AS pending,
  coalesce(reboot.servicing, false) AS servicing, coalesce(reboot.update_agent, false) AS update_agent,
  coalesce(reboot.file_renames, false) AS file_renames, coalesce(reboot.client, false) AS client
FROM snap
