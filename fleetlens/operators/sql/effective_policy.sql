-- Winning value per device and setting among applied policies.
WITH snap AS (
  SELECT * FROM device_inventory
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY collected_at DESC) = 1),
ap AS (SELECT resource_id, unnest(applied_policies) AS a FROM snap),
pv AS (SELECT DISTINCT policy_name, key_path, value_name, value, type FROM policy_values),
j AS (SELECT ap.resource_id, pv.*, ap.a.applied_order AS applied_order
      FROM ap JOIN pv ON lower(pv.policy_name) = lower(ap.a.policy_name)
      WHERE lower(ap.a.policy_name) <> 'local policy'),
eff AS (
  SELECT resource_id, key_path, value_name, value, type, policy_name, applied_order FROM j
  QUALIFY row_number() OVER (PARTITION BY resource_id, lower(key_path), lower(value_name)
    ORDER BY applied_order DESC NULLS LAST, value NULLS LAST, type NULLS LAST,
             key_path NULLS LAST, value_name NULLS LAST, policy_name NULLS LAST) = 1)
SELECT * FROM eff
