-- Valid program rows: known device, non-blank name; distinct, name trimmed.
SELECT DISTINCT p.resource_id, p.publisher, trim(p.display_name) AS display_name, p.version,
  p.install_date, try_strptime(p.install_date, '%Y%m%d')::DATE AS install_on, p.product_code
FROM programs p
WHERE p.resource_id IN (SELECT resource_id FROM devices)
  AND p.display_name IS NOT NULL AND trim(p.display_name) <> ''
